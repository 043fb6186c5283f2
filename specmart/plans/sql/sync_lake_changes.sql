-- What each sync of the lake does to every snapshot.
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
windows AS (
    SELECT source_file AS synced_after, place,
           lead(landed) OVER (ORDER BY place) AS next_landed FROM deliveries
),
counts AS (
    SELECT w.synced_after, w.place, c.source_file, count(*) AS row_count
    FROM windows w JOIN cleaned c ON w.next_landed IS NULL OR c.landed_at < w.next_landed
    GROUP BY w.synced_after, w.place, c.source_file
)
SELECT synced_after, source_file,
       CASE lag(row_count) OVER (PARTITION BY source_file ORDER BY place)
            WHEN row_count THEN 'kept' ELSE CASE WHEN lag(row_count) OVER (PARTITION BY source_file ORDER BY place) IS NULL
            THEN 'added' ELSE 'replaced' END END AS action, row_count
FROM counts
