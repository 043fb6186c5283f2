-- Rows of the three reports and the correlation.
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
top_range AS (
    SELECT CAST(row_number() OVER (ORDER BY range_km DESC, brand, model) AS INTEGER) AS rank_no,
           brand, model, range_km
    FROM latest
    ORDER BY rank_no LIMIT 10
),
top_battery AS (
    SELECT CAST(row_number() OVER (ORDER BY avg_battery DESC, brand) AS INTEGER) AS rank_no,
           brand, avg_battery
    FROM (SELECT brand, round(avg(battery_capacity_kWh), 2) AS avg_battery FROM latest GROUP BY brand)
    ORDER BY rank_no LIMIT 10
),
top_speed AS (
    SELECT CAST(row_number() OVER (ORDER BY avg_speed DESC, brand) AS INTEGER) AS rank_no,
           brand, avg_speed
    FROM (SELECT brand, round(avg(top_speed_kmh), 1) AS avg_speed FROM latest GROUP BY brand)
    ORDER BY rank_no LIMIT 10
)
SELECT 'top_longest_range' AS report, rank_no, brand, model, CAST(range_km AS DOUBLE) AS report_value FROM top_range
UNION ALL SELECT 'avg_battery_by_brand', rank_no, brand, NULL, avg_battery FROM top_battery
UNION ALL SELECT 'avg_speed_by_brand', rank_no, brand, NULL, avg_speed FROM top_speed
UNION ALL SELECT 'correlation', 1, NULL, NULL, (SELECT CASE WHEN count(*) < 2 THEN NULL WHEN bool_or(isnan(battery_capacity_kWh)) THEN CAST('NaN' AS DOUBLE) WHEN min(battery_capacity_kWh) = max(battery_capacity_kWh) OR min(range_km) = max(range_km) THEN NULL ELSE greatest(-1.0, least(1.0, corr(battery_capacity_kWh, range_km))) END FROM latest
    WHERE battery_capacity_kWh IS NOT NULL AND range_km IS NOT NULL)
