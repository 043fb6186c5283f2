-- Latest cleaned rows breaking a row-level check.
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
flagged AS (
    SELECT source_file, line_no, brand, model,
           list_filter([
               CASE WHEN brand IS NULL THEN 1 END,
               CASE WHEN model IS NULL THEN 2 END,
               CASE WHEN top_speed_kmh IS NOT NULL AND NOT (top_speed_kmh BETWEEN 1 AND 500) THEN 3 END,
               CASE WHEN battery_capacity_kWh IS NOT NULL AND (isnan(battery_capacity_kWh)
                         OR NOT (battery_capacity_kWh BETWEEN 5 AND 300)) THEN 4 END,
               CASE WHEN range_km IS NOT NULL AND NOT (range_km BETWEEN 20 AND 2000) THEN 5 END,
               CASE WHEN drivetrain IS NOT NULL AND drivetrain NOT IN ('FWD', 'RWD', 'AWD', '4WD') THEN 6 END
           ], lambda x: x IS NOT NULL) AS failed_rules
    FROM latest
)
SELECT source_file, line_no, brand, model, CAST(failed_rules AS INTEGER[]) AS failed_rules FROM flagged WHERE len(failed_rules) > 0
