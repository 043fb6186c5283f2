-- Raw rows per UTC landing day and snapshot file.
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, source_file, CAST(count(*) AS BIGINT) AS row_count
FROM spec_rows GROUP BY 1, 2
