SELECT feature,
       avg(value) FILTER (class = 1) AS fraud_mean, avg(value) FILTER (class = 0) AS normal_mean,
       stddev_samp(value) FILTER (class = 1) AS fraud_std, stddev_samp(value) FILTER (class = 0) AS normal_std,
       (fraud_mean - normal_mean) / nullif(sqrt((fraud_std ^ 2 + normal_std ^ 2) / 2), 0) AS separation
FROM (SELECT unnest($feature_names) AS feature) LEFT JOIN ($usable_values) USING (feature)
GROUP BY feature
