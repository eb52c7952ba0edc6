SELECT class, count(*) AS rows_in, count(*) FILTER (NOT kept) AS rows_dropped,
       count(*) FILTER (kept) AS rows_kept, count(*) FILTER (kept AND infinite) AS kept_with_infinity,
       100 * rows_kept / rows_in AS kept_pct
FROM (SELECT class, [$components, amount, time_seconds]::DOUBLE[] AS checked,
             len(list_filter(checked, lambda x: NOT isnan(x))) = 30 AS kept,
             len(list_filter(checked, lambda x: isinf(x))) > 0 AS infinite
      FROM ($repaired_txns))
GROUP BY class
