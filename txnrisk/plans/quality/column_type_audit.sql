WITH stored AS (
    SELECT txn_id, unnest($raw_names) AS column_name,
           unnest([time_text, $components, amount, class]) AS text
    FROM (SELECT txn_id, coalesce("time".long::VARCHAR, "time".string) AS time_text,
                 COLUMNS('^(v[0-9]+|amount|class)$')::VARCHAR
          FROM card_txns)
), repaired AS (
    SELECT txn_id, unnest($raw_names) AS column_name,
           unnest([time_seconds, $components, amount, class]::DOUBLE[]) AS value
    FROM ($repaired_txns)
)
SELECT column_name,
       CASE column_name WHEN 'time' THEN 'struct' WHEN 'class' THEN 'bigint'
                        WHEN 'v9' THEN 'string' WHEN 'v22' THEN 'string' ELSE 'double' END AS type_before,
       if(column_name IN ('time', 'class'), 'bigint', 'double') AS type_after,
       count(txn_id) FILTER (text IS NULL) AS null_values,
       count(txn_id) FILTER (text IS NOT NULL AND value IS NULL) AS unparsable,
       count(txn_id) FILTER (NOT isfinite(value)) AS non_finite,
       count(txn_id) FILTER (isfinite(value)) AS good_values
FROM (SELECT unnest($raw_names) AS column_name)
LEFT JOIN stored USING (column_name)
LEFT JOIN repaired USING (txn_id, column_name)
GROUP BY column_name
