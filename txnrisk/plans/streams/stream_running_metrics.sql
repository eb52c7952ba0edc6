SELECT *, 100 * (tp + tn) / (tp + fp + fn + tn) AS accuracy_pct, $precision_and_recall
FROM (SELECT run_id, $cells FROM (SELECT DISTINCT * FROM run_predictions WHERE class IN (0, 1)) GROUP BY ALL)
