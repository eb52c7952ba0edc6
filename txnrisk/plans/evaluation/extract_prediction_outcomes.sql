SELECT extract_name, run_id, txn_id, amount, class, fraud_score
FROM (SELECT 'correct' AS extract_name, * FROM run_predictions WHERE prediction = class
      UNION ALL
      SELECT 'caught', * FROM run_predictions WHERE prediction = 1 AND class = 1
      UNION ALL
      SELECT 'flagged', * FROM run_predictions WHERE prediction = 1)
