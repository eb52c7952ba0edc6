WITH kinds AS (
    SELECT column_name,
           CASE WHEN trim(text, ' ') = '' THEN 'empty'
                WHEN regexp_full_match(trim(text, ' '), '[+-]?[0-9]+')
                     AND TRY_CAST(text AS BIGINT) IS NOT NULL THEN 'integer'
                WHEN number IS NOT NULL THEN 'decimal'
                ELSE 'other'
           END AS kind
    FROM (SELECT unnest(names) AS column_name, unnest(fields) AS text, unnest(numbers) AS number
          FROM ($upload_lines) WHERE is_good)
), found AS (
    SELECT column_name, count(*) AS files
    FROM (SELECT unnest(names) AS column_name FROM ($upload_headers) WHERE NOT clashes)
    GROUP BY ALL
)
SELECT column_name, files,
       count(*) FILTER (kind = 'empty') AS empty_values,
       count(*) FILTER (kind = 'integer') AS integer_values,
       count(*) FILTER (kind = 'decimal') AS decimal_values,
       count(*) FILTER (kind = 'other') AS other_values,
       CASE WHEN count(*) FILTER (kind != 'empty') = 0 THEN 'string'
            WHEN integer_values = count(*) FILTER (kind != 'empty') THEN 'bigint'
            WHEN 2 * integer_values > count(*) FILTER (kind != 'empty')
                 THEN 'struct<long:bigint,string:string>'
            WHEN other_values = 0 THEN 'double'
            ELSE 'string'
       END AS found_type
FROM found LEFT JOIN kinds USING (column_name)
GROUP BY column_name, files
