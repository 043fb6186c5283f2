-- Rows, repeated lines, landing window and late rows per snapshot.
WITH firsts AS (SELECT source_file, min(landed_at) AS first_at FROM spec_rows GROUP BY source_file)
SELECT s.source_file, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT s.line_no) AS BIGINT) AS distinct_lines,
       CAST(count(*) - count(DISTINCT s.line_no) AS BIGINT) AS repeated_rows,
       min(s.landed_at) AS first_landed_at, max(s.landed_at) AS last_landed_at,
       CAST(count_if(s.landed_at > f.first_at + INTERVAL 24 HOUR) AS BIGINT) AS late_rows,
       s.source_file = (SELECT max(source_file) FROM spec_rows) AS is_current
FROM spec_rows s JOIN firsts f ON s.source_file = f.source_file
GROUP BY s.source_file
