SELECT file_path, {'long': whole, 'string': if(whole IS NULL, nullif(text, ''), NULL)} AS "time"
FROM (SELECT file_path, fields[list_position(names, 'time')] AS text,
             if(regexp_full_match(trim(text, ' '), '[+-]?[0-9]+'), TRY_CAST(text AS BIGINT), NULL) AS whole
      FROM ($upload_lines)
      WHERE is_good AND list_contains(names, 'time'))
