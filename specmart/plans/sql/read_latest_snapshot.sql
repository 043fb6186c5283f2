-- Rows of the snapshot whose name sorts last among visible non-folder entries.
SELECT * FROM spec_rows
WHERE source_file = (
    SELECT max(entry_name) FROM snapshot_listing
    WHERE NOT is_dir AND NOT starts_with(entry_name, '.') AND NOT starts_with(entry_name, '_')
)
