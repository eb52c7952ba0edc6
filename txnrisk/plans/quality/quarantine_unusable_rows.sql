SELECT txn_id, class,
       list_filter($raw_names, lambda name, i: isfinite(checked[i]) IS NOT TRUE) AS bad_columns
FROM (SELECT txn_id, class,
             [time_seconds, $components, amount, if(class IN (0, 1), class, NULL)]::DOUBLE[] AS checked
      FROM ($repaired_txns))
WHERE len(bad_columns) > 0
