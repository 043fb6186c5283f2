-- Brand averages per snapshot with the snapshot's first landing time.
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
firsts AS (SELECT source_file, min(landed_at) AS snapshot_landed_at FROM spec_rows GROUP BY source_file)
SELECT c.source_file, c.brand, f.snapshot_landed_at, CAST(count(*) AS BIGINT) AS row_count,
       avg(c.battery_capacity_kWh) AS avg_battery, avg(c.range_km) AS avg_range, avg(c.top_speed_kmh) AS avg_top_speed
FROM cleaned c JOIN firsts f ON c.source_file = f.source_file
GROUP BY c.source_file, c.brand, f.snapshot_landed_at
