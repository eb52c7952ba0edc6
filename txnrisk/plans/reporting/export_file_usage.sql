WITH paths AS (
    SELECT DISTINCT file_path FROM export_lines
), loaded AS (
    SELECT manifest_id, file_path FROM ($entry_files)
    UNION
    SELECT manifest_id, file_path
    FROM ($manifest_prefixes) JOIN paths ON starts_with(file_path, prefix)
    WHERE format = 'csv'
)
SELECT file_path, count(manifest_id) AS manifests, min(manifest_id) AS first_manifest_id
FROM paths LEFT JOIN loaded USING (file_path)
GROUP BY file_path
