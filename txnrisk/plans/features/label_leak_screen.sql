WITH ranked AS (
    SELECT feature, class,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM ($usable_values)
), areas AS (
    SELECT feature, count(*) FILTER (class = 1) AS frauds, count(*) FILTER (class = 0) AS normal,
           (sum(mid_rank) FILTER (class = 1) - frauds * (frauds + 1) / 2) / nullif(frauds * normal, 0) AS auc
    FROM ranked
    GROUP BY feature
)
SELECT feature, auc, greatest(auc, 1 - auc) AS strength, strength >= 0.99 AS suspect
FROM (SELECT unnest($feature_names) AS feature) LEFT JOIN areas USING (feature)
