SELECT run_id, model_name,
       (SELECT count(*) FROM card_txns) AS dataset_txns,
       (SELECT count(*) FROM card_txns WHERE class = 1) AS dataset_frauds,
       count(txn_id) AS test_txns, count(*) FILTER (class = 1) AS test_frauds,
       count(*) FILTER (class = 1 AND prediction = 1) AS frauds_caught,
       100 * count(*) FILTER (class = prediction) / nullif(test_txns, 0) AS accuracy_pct
FROM model_runs LEFT JOIN run_predictions USING (run_id)
GROUP BY run_id, model_name
