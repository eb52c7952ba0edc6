SELECT feature, feature_no, count(*) AS txns, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std
FROM ($usable_values)
GROUP BY ALL
