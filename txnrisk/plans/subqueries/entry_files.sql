WITH entries AS (
    SELECT manifest_id, entry ->> 'url' AS url, lower(entry ->> 'mandatory') = 'true' AS mandatory
    FROM (SELECT manifest_id, unnest(json_extract(body, '$.entries[*]')) AS entry
          FROM ($readable_manifests))
), named AS (
    SELECT manifest_id, mandatory, file_path
    FROM entries
    LEFT JOIN (SELECT DISTINCT file_path FROM export_lines)
           ON if(ends_with(url, '/'), starts_with(file_path, url), file_path = url)
)
SELECT DISTINCT manifest_id, file_path, ',' AS delimiter, '"' AS quote, true AS has_header
FROM named
WHERE file_path IS NOT NULL
  AND manifest_id NOT IN (SELECT manifest_id FROM named WHERE mandatory AND file_path IS NULL)
