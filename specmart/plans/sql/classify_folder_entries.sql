-- Reader, hidden flag, name rank and current flag of every folder entry.
WITH ranked AS (
    SELECT entry_name,
           CASE WHEN ends_with(entry_name, '.csv') THEN 'csv'
                WHEN ends_with(entry_name, '.parquet') THEN 'parquet'
                WHEN is_dir THEN 'folder' ELSE 'unsupported' END AS format,
           (starts_with(entry_name, '.') OR starts_with(entry_name, '_')) AS is_hidden,
           is_dir,
           CAST(row_number() OVER (ORDER BY entry_name DESC) AS INTEGER) AS name_rank
    FROM snapshot_listing
)
SELECT entry_name, format, is_hidden, name_rank,
       coalesce(name_rank = (SELECT min(name_rank) FROM ranked WHERE NOT is_hidden AND NOT is_dir), false)
           AS is_current
FROM ranked
