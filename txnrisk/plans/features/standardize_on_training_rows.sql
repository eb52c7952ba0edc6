SELECT txn_id, split, list(if(std > 0, (value - mean) / std, 0) ORDER BY feature_no) AS standardized
FROM (SELECT *, avg(value) FILTER (split = 'train') OVER feature_values AS mean,
             stddev_samp(value) FILTER (split = 'train') OVER feature_values AS std
      FROM ($usable_values)
      WINDOW feature_values AS (PARTITION BY feature))
GROUP BY ALL
