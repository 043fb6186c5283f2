-- Final running counts of rules 1-6 per snapshot file.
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
counts AS (
    SELECT source_file, count(*) AS n,
           count_if(brand IS NULL) AS m1,
           count_if(model IS NULL) AS m2,
           count_if(top_speed_kmh IS NULL) AS m3,
           count_if(top_speed_kmh IS NOT NULL AND NOT (top_speed_kmh BETWEEN 1 AND 500)) AS u3,
           count_if(battery_capacity_kWh IS NULL) AS m4,
           count_if(battery_capacity_kWh IS NOT NULL AND (isnan(battery_capacity_kWh)
                    OR NOT (battery_capacity_kWh BETWEEN 5 AND 300))) AS u4,
           count_if(range_km IS NULL) AS m5,
           count_if(range_km IS NOT NULL AND NOT (range_km BETWEEN 20 AND 2000)) AS u5,
           count_if(drivetrain IS NULL) AS m6,
           count_if(drivetrain IS NOT NULL AND drivetrain NOT IN ('FWD', 'RWD', 'AWD', '4WD')) AS u6,
           count_if(length_m IS NULL) AS m7,
           count_if(cargo_volume_l IS NULL) AS m8
    FROM cleaned GROUP BY source_file
),
results AS (
    SELECT source_file, 1 AS rule_id, 'brand' AS column_name, m1 = 0 AS success, n AS element_count, m1 AS missing_count, m1 AS unexpected_count FROM counts
    UNION ALL SELECT source_file, 2, 'model', m2 = 0, n, m2, m2 FROM counts
    UNION ALL SELECT source_file, 3, 'top_speed_kmh', u3 = 0, n, m3, u3 FROM counts
    UNION ALL SELECT source_file, 4, 'battery_capacity_kWh', u4 = 0, n, m4, u4 FROM counts
    UNION ALL SELECT source_file, 5, 'range_km', u5 = 0, n, m5, u5 FROM counts
    UNION ALL SELECT source_file, 6, 'drivetrain', u6 = 0, n, m6, u6 FROM counts
)
SELECT source_file, rule_id, CAST(element_count AS BIGINT) AS element_count,
       CAST(missing_count AS BIGINT) AS missing_count, CAST(unexpected_count AS BIGINT) AS unexpected_count, success
FROM results
