SELECT DISTINCT run_id, txn_id, model_name, merchant_id, amount, fraud_score
FROM run_predictions LEFT JOIN model_runs USING (run_id)
WHERE prediction = 1
