SELECT txn_id, class, list(if(std > 0, value / std, 0) ORDER BY feature_no) AS scaled
FROM (SELECT *, stddev_samp(value) OVER (PARTITION BY feature) AS std FROM ($usable_values))
GROUP BY ALL
