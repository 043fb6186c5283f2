-- Valid rows of the latest snapshot with the keys of a star schema built from them alone.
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
valid AS (
    SELECT * FROM cleaned
    WHERE source_file = (SELECT max(source_file) FROM spec_rows)
      AND top_speed_kmh BETWEEN 1 AND 500
      AND NOT isnan(battery_capacity_kWh) AND battery_capacity_kWh BETWEEN 5 AND 300
      AND range_km BETWEEN 20 AND 2000
      AND (drivetrain IS NULL OR drivetrain IN ('FWD', 'RWD', 'AWD', '4WD'))
),
brands AS (
    SELECT brand, row_number() OVER (ORDER BY min(line_no), brand) AS brand_id FROM valid GROUP BY brand
),
models AS (
    SELECT model, brand, row_number() OVER (ORDER BY min(line_no), model, brand) AS model_id FROM valid GROUP BY model, brand
)
SELECT v.line_no, v.brand, v.model, b.brand_id, m.model_id, v.top_speed_kmh, v.battery_capacity_kWh, v.range_km,
       v.length_m, v.width_m, v.height_m, v.cargo_volume_l, v.towing_capacity_kg
FROM valid v JOIN brands b ON v.brand = b.brand JOIN models m ON v.model = m.model AND v.brand = m.brand
