-- Model dimension with brand keys and dense first-seen keys.
WITH cleaned AS (
    SELECT source_file, line_no, landed_at,
           CASE WHEN brand IS NULL OR trim(brand, ' ') = '' THEN 'Unknown' ELSE brand END AS brand,
           CASE WHEN model IS NULL OR trim(model, ' ') = '' THEN 'Unknown' ELSE model END AS model,
           top_speed_kmh, battery_capacity_kWh, efficiency_wh_per_km, range_km,
           acceleration_0_100_s, fast_charging_power_kw_dc,
           coalesce(towing_capacity_kg, 0) AS towing_capacity_kg,
           TRY_CAST(regexp_replace(cargo_volume_l, '[^0-9.]', '', 'g') AS DOUBLE)
               * CASE WHEN cargo_volume_l LIKE '%banana%' THEN 20 ELSE 1 END AS cargo_volume_l,
           seats, drivetrain, segment, car_body_type, source_url,
           CAST(length_mm AS DOUBLE) / 1000 AS length_m,
           CAST(width_mm AS DOUBLE) / 1000 AS width_m,
           CAST(height_mm AS DOUBLE) / 1000 AS height_m
    FROM spec_rows
    WHERE top_speed_kmh > 0 AND battery_capacity_kWh > 0 AND range_km > 0
),
latest AS (
    SELECT * FROM cleaned WHERE source_file = (SELECT max(source_file) FROM spec_rows)
),
dim_brand AS (
    SELECT brand, CAST(row_number() OVER (ORDER BY min(line_no), brand) AS BIGINT) AS brand_id
    FROM latest GROUP BY brand
),
model_firsts AS (
    SELECT model, brand, min(line_no) AS first_line FROM latest GROUP BY model, brand
),
dim_model AS (
    SELECT m.model, m.brand, b.brand_id,
           CAST(row_number() OVER (ORDER BY m.first_line, m.model, m.brand) AS BIGINT) AS model_id
    FROM model_firsts m JOIN dim_brand b ON m.brand = b.brand
)
SELECT model, brand, brand_id, model_id FROM dim_model
