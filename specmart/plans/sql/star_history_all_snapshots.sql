-- The fact of all snapshots; brands and models are numbered by their first landing.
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
brands AS (
    SELECT brand, row_number() OVER (ORDER BY min((landed_at, source_file, line_no)), brand) AS brand_id
    FROM cleaned GROUP BY brand
),
models AS (
    SELECT model, brand, row_number() OVER (ORDER BY min((landed_at, source_file, line_no)), model, brand) AS model_id
    FROM cleaned GROUP BY model, brand
)
SELECT c.source_file, c.line_no, b.brand_id, m.model_id, c.top_speed_kmh, c.battery_capacity_kWh, c.range_km,
       c.length_m, c.width_m, c.height_m, c.cargo_volume_l, c.towing_capacity_kg
FROM cleaned c JOIN brands b ON c.brand = b.brand JOIN models m ON c.model = m.model AND c.brand = m.brand
