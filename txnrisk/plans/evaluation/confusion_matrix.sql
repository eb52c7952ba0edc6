SELECT run_id, class, prediction, count(*) AS txns,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY run_id, class) AS class_pct
FROM run_predictions
GROUP BY run_id, class, prediction
