WITH ranked AS (
    SELECT run_id, class,
           sum(1 - class) OVER rising - sum(1 - class) OVER (PARTITION BY run_id, fraud_score) / 2 AS wins,
           avg(class) OVER (PARTITION BY run_id ORDER BY fraud_score DESC) AS precision_here,
           abs(sum(class) OVER rising / sum(class) OVER run
               - sum(1 - class) OVER rising / sum(1 - class) OVER run) AS gap
    FROM run_predictions
    WHERE class IN (0, 1)
    WINDOW run AS (PARTITION BY run_id), rising AS (PARTITION BY run_id ORDER BY fraud_score)
)
SELECT run_id, count(*) FILTER (class = 1) AS frauds, count(*) FILTER (class = 0) AS normal,
       if(frauds * normal > 0, sum(wins * class) / (frauds * normal), NULL) AS roc_auc,
       if(frauds * normal > 0, avg(precision_here) FILTER (class = 1), NULL) AS average_precision,
       if(frauds * normal > 0, max(gap), NULL) AS ks
FROM ranked
GROUP BY run_id
