SELECT manifest_id,
       lower(coalesce(body ->> '$.globalUploadSettings.format', 'csv')) AS format,
       coalesce(body ->> '$.globalUploadSettings.delimiter', ',') AS delimiter,
       coalesce(body ->> '$.globalUploadSettings.textqualifier', '"') AS quote,
       lower(coalesce(body ->> '$.globalUploadSettings.containsHeader', '')) != 'false' AS has_header,
       unnest(json_extract_string(body, '$.fileLocations[*].URIPrefixes[*]')) AS prefix
FROM ($readable_manifests)
