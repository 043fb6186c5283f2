-- The brand report after each delivery, computed from all its rows at once.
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
deliveries AS (
    SELECT source_file, row_number() OVER (ORDER BY min(landed_at), source_file) AS place, min(landed_at) AS landed
    FROM spec_rows GROUP BY source_file
),
valid AS (
    SELECT c.*, d.place FROM cleaned c JOIN deliveries d ON c.source_file = d.source_file
    WHERE top_speed_kmh BETWEEN 1 AND 500
      AND NOT isnan(battery_capacity_kWh) AND battery_capacity_kWh BETWEEN 5 AND 300
      AND range_km BETWEEN 20 AND 2000
      AND (drivetrain IS NULL OR drivetrain IN ('FWD', 'RWD', 'AWD', '4WD'))
),
named AS (
    SELECT place, brand, battery_capacity_kWh, top_speed_kmh, range_km, FALSE AS everything FROM valid
    UNION ALL
    SELECT place, NULL, battery_capacity_kWh, top_speed_kmh, range_km, TRUE FROM valid
)
SELECT d.source_file, n.brand, count(*) AS row_count, avg(n.battery_capacity_kWh) AS avg_battery,
       avg(n.top_speed_kmh) AS avg_speed, max(n.range_km) AS max_range_km,
       CASE WHEN count(*) > 1 AND min(n.battery_capacity_kWh) < max(n.battery_capacity_kWh)
                 AND min(n.range_km) < max(n.range_km)
            THEN corr(n.battery_capacity_kWh, n.range_km) END AS correlation
FROM deliveries d JOIN named n ON n.place <= d.place
GROUP BY d.source_file, n.brand, n.everything
