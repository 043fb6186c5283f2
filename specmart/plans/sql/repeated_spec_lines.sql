-- (snapshot, line) pairs landed more than once and whether the copies are equal.
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (landed_at, brand, model, top_speed_kmh, battery_capacity_kWh, battery_type,
                       efficiency_wh_per_km, range_km, acceleration_0_100_s, fast_charging_power_kw_dc,
                       towing_capacity_kg, cargo_volume_l, seats, drivetrain, segment, length_mm,
                       width_mm, height_mm, car_body_type, source_url)) = 1 AS all_equal
FROM spec_rows GROUP BY source_file, line_no HAVING count(*) > 1
