WITH judged AS (
    SELECT file_path, line,
           trim(fields[list_position(names, 'time')], ' ') AS time_text,
           list_filter(($raw_names)[2:30], lambda n: numbers[list_position(names, n)] IS NULL) AS bad,
           CASE WHEN clashes THEN 'clashing_header'
                WHEN NOT list_has_all(names, $raw_names) THEN 'missing_column'
                WHEN NOT is_good THEN 'malformed'
                WHEN NOT regexp_full_match(time_text, '[+-]?[0-9]+')
                     OR TRY_CAST(time_text AS BIGINT) IS NULL THEN 'bad_time'
                WHEN len(bad) > 0 THEN 'bad_number'
                WHEN trim(fields[list_position(names, 'class')], ' ') NOT IN ('0', '1') THEN 'bad_class'
           END AS reason
    FROM ($upload_lines)
)
SELECT file_path, line, reason, if(reason = 'bad_number', bad[1], NULL) AS bad_column
FROM judged
WHERE reason IS NOT NULL
