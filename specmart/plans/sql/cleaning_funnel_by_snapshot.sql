-- Raw, dropped and kept rows per snapshot and what cleaning fills.
WITH flagged AS (
    SELECT source_file,
           coalesce(top_speed_kmh > 0, false) AND coalesce(battery_capacity_kWh > 0, false)
               AND coalesce(range_km > 0, false) AS kept,
           brand IS NULL OR trim(brand, ' ') = '' AS unknown_brand,
           model IS NULL OR trim(model, ' ') = '' AS unknown_model,
           TRY_CAST(regexp_replace(cargo_volume_l, '[^0-9.]', '', 'g') AS DOUBLE) IS NULL AS null_cargo,
           towing_capacity_kg IS NULL AS filled_towing
    FROM spec_rows
)
SELECT source_file,
       CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count_if(NOT kept) AS BIGINT) AS dropped_rows,
       CAST(count_if(kept) AS BIGINT) AS kept_rows,
       CAST(count_if(kept AND unknown_brand) AS BIGINT) AS unknown_brand,
       CAST(count_if(kept AND unknown_model) AS BIGINT) AS unknown_model,
       CAST(count_if(kept AND null_cargo) AS BIGINT) AS null_cargo,
       CAST(count_if(kept AND filled_towing) AS BIGINT) AS filled_towing
FROM flagged GROUP BY source_file
