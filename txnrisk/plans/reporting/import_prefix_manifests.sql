WITH selected_files AS (
    SELECT DISTINCT manifest_id, file_path, delimiter, quote, has_header
    FROM ($manifest_prefixes)
    JOIN (SELECT DISTINCT file_path FROM export_lines) ON starts_with(file_path, prefix)
    WHERE format = 'csv'
)
$rows_of_selected_files
