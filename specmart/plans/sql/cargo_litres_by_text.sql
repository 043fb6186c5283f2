-- Conversion of every distinct cargo text to litres.
WITH texts AS (
    SELECT cargo_volume_l AS cargo_text, CAST(count(*) AS BIGINT) AS row_count,
           TRY_CAST(regexp_replace(cargo_volume_l, '[^0-9.]', '', 'g') AS DOUBLE) AS number
    FROM spec_rows GROUP BY cargo_volume_l
)
SELECT cargo_text, row_count, number,
       number * CASE WHEN cargo_text LIKE '%banana%' THEN 20 ELSE 1 END AS litres,
       number * CASE WHEN regexp_matches(cargo_text, '(?i)banana') THEN 20 ELSE 1 END AS litres_any_case
FROM texts
