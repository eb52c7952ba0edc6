SELECT run_id, count(txn_id) AS txns, count(*) FILTER (class = prediction) AS correct,
       count(*) FILTER (class = 1) AS frauds, count(*) FILTER (prediction = 1) AS flagged,
       count(*) FILTER (class = 1 AND prediction = 1) AS caught,
       coalesce(sum(amount) FILTER (prediction = 1 AND amount > 0 AND isfinite(amount)), 0) AS flagged_amount
FROM model_runs FULL JOIN run_predictions USING (run_id)
GROUP BY ALL
