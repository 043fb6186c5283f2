-- Least-squares line of range on battery over every cleaned row.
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
used AS (
    SELECT battery_capacity_kWh AS x, CAST(range_km AS DOUBLE) AS y FROM cleaned
    WHERE isfinite(battery_capacity_kWh) AND range_km IS NOT NULL
)
SELECT CASE WHEN count(*) >= 2 AND min(x) <> max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND min(x) <> max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(x) <> max(x) AND min(y) <> max(y) THEN regr_r2(y, x) END AS r2,
       CAST(count(*) AS BIGINT) AS n
FROM used
