-- Changes of (brand, model) between the current and the previous snapshot.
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
names AS (SELECT DISTINCT source_file FROM spec_rows ORDER BY source_file DESC LIMIT 2),
cur AS (SELECT max(source_file) AS f FROM names),
prev AS (SELECT max(source_file) AS f FROM names WHERE source_file < (SELECT f FROM cur)),
c AS (SELECT * FROM cleaned WHERE source_file IN (SELECT source_file FROM names)),
pairs AS (
    SELECT brand, model,
           CAST(count_if(source_file = (SELECT f FROM cur)) AS BIGINT) AS current_rows,
           CAST(count_if(source_file = (SELECT f FROM prev)) AS BIGINT) AS previous_rows
    FROM c GROUP BY brand, model
),
ct AS (SELECT DISTINCT brand, model, top_speed_kmh, battery_capacity_kWh, range_km FROM c WHERE source_file = (SELECT f FROM cur)),
pt AS (SELECT DISTINCT brand, model, top_speed_kmh, battery_capacity_kWh, range_km FROM c WHERE source_file = (SELECT f FROM prev)),
diff AS (
    SELECT DISTINCT brand, model FROM ((SELECT * FROM ct EXCEPT SELECT * FROM pt)
                                       UNION ALL (SELECT * FROM pt EXCEPT SELECT * FROM ct))
)
SELECT p.brand, p.model,
       CASE WHEN p.previous_rows = 0 THEN 'added' WHEN p.current_rows = 0 THEN 'removed'
            WHEN d.brand IS NOT NULL THEN 'changed' ELSE 'unchanged' END AS change,
       p.current_rows, p.previous_rows
FROM pairs p LEFT JOIN diff d ON p.brand = d.brand AND p.model = d.model
