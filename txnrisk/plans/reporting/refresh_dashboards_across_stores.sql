WITH settings AS (
    SELECT manifest_id, body,
           lower(coalesce(body ->> '$.globalUploadSettings.format', 'csv')) AS format,
           coalesce(body ->> '$.globalUploadSettings.delimiter', ',') AS delimiter,
           coalesce(body ->> '$.globalUploadSettings.textqualifier', '"') AS quote,
           lower(coalesce(body ->> '$.globalUploadSettings.containsHeader', '')) != 'false' AS has_header,
           CASE WHEN format NOT IN ('csv', 'parquet') THEN NULL
                WHEN json_type(body, '$.entries') = 'ARRAY' THEN 'entries'
                WHEN json_type(body, '$.fileLocations') = 'ARRAY' THEN 'prefixes' END AS style
    FROM ($readable_manifests)
), paths AS (
    SELECT DISTINCT file_path FROM export_lines
), named AS (
    SELECT manifest_id, lower(entry ->> 'mandatory') = 'true' AS mandatory, file_path
    FROM (SELECT manifest_id, entry, entry ->> 'url' AS url
          FROM (SELECT manifest_id, unnest(json_extract(body, '$.entries[*]')) AS entry
                FROM settings WHERE style = 'entries'))
    LEFT JOIN paths ON if(ends_with(url, '/'), starts_with(file_path, url), file_path = url)
), missing AS (
    SELECT manifest_id FROM named WHERE mandatory AND file_path IS NULL
), prefixes AS (
    SELECT manifest_id, format,
           unnest(json_extract_string(body, '$.fileLocations[*].URIPrefixes[*]')) AS prefix
    FROM settings WHERE style = 'prefixes'
), selected_files AS (
    SELECT manifest_id, file_path, delimiter, quote, has_header
    FROM (SELECT manifest_id, file_path FROM named ANTI JOIN missing USING (manifest_id)
          UNION
          SELECT manifest_id, file_path
          FROM prefixes JOIN paths ON starts_with(file_path, prefix) WHERE format = 'csv')
    JOIN settings USING (manifest_id)
), loaded AS (
    SELECT manifest_id, class, prediction FROM ($rows_after_headers)
    UNION ALL
    SELECT manifest_id, class, prediction
    FROM (SELECT DISTINCT manifest_id, run_id
          FROM prefixes JOIN model_runs ON starts_with(output_folder, prefix) WHERE format = 'parquet')
    JOIN run_predictions USING (run_id)
), counts AS (
    SELECT manifest_id, style, $cells
    FROM settings LEFT JOIN loaded USING (manifest_id)
    GROUP BY manifest_id, style
)
SELECT manifest_id,
       CASE WHEN style IS NULL THEN 'unreadable'
            WHEN manifest_id IN (SELECT manifest_id FROM missing) THEN 'missing'
            WHEN tp + fp + fn + tn = 0 THEN 'empty'
            ELSE 'loaded' END AS status,
       tp + fp + fn + tn AS txns, tp, fp, fn, tn, 100 * (tp + tn) / nullif(txns, 0) AS accuracy_pct
FROM counts
