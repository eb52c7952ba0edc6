SELECT *, $precision_and_recall, 100 * fp / nullif(fp + tn, 0) AS false_positive_pct
FROM (SELECT run_id, threshold_pct, $cells
      FROM (SELECT run_id, class, threshold_pct, (fraud_score > threshold_pct / 100)::INTEGER AS prediction
            FROM (SELECT *, unnest(range(0, 101, 5))::INTEGER AS threshold_pct FROM run_predictions)
            WHERE class IN (0, 1))
      GROUP BY ALL)
