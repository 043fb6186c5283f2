-- Brand keys of the star schema of every delivery, numbered within the delivery.
WITH cleaned AS (
    SELECT source_file, line_no,
           CASE WHEN brand IS NULL OR trim(brand, ' ') = '' THEN 'Unknown' ELSE brand END AS brand,
           CASE WHEN model IS NULL OR trim(model, ' ') = '' THEN 'Unknown' ELSE model END AS model
    FROM spec_rows
    WHERE top_speed_kmh > 0 AND battery_capacity_kWh > 0 AND range_km > 0
),
deliveries AS (
    SELECT source_file, row_number() OVER (ORDER BY min(landed_at), source_file) AS version
    FROM spec_rows WHERE source_file IN (SELECT source_file FROM cleaned) GROUP BY source_file
),
brands AS (
    SELECT version, source_file, brand, count(DISTINCT model) AS model_count, count(*) AS row_count,
           row_number() OVER (PARTITION BY version ORDER BY min(line_no), brand) AS brand_id
    FROM cleaned JOIN deliveries USING (source_file) GROUP BY version, source_file, brand
)
SELECT CAST(b.version AS INTEGER) AS version, b.brand, b.source_file, b.brand_id,
       p.brand_id AS previous_brand_id, b.model_count, CAST(b.row_count AS BIGINT) AS row_count
FROM brands b LEFT JOIN brands p ON p.version = b.version - 1 AND p.brand = b.brand
