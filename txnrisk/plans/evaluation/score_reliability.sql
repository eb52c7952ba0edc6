SELECT run_id, least(floor(10 * fraud_score), 9)::INTEGER AS score_bin, count(*) AS txns,
       avg(fraud_score) AS mean_score, avg(class) AS fraud_share, avg((fraud_score - class) ^ 2) AS brier
FROM run_predictions
WHERE class IN (0, 1)
GROUP BY ALL
