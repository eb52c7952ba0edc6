SELECT *, 100 * (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy_pct,
       100 * (fp + tn) / nullif(tp + fp + fn + tn, 0) AS never_flag_accuracy_pct,
       $precision_and_recall,
       if(tp = 0, 0, 200 * tp / (2 * tp + fp + fn)) AS f1_pct,
       100 * fp / nullif(fp + tn, 0) AS false_positive_pct
FROM (SELECT run_id, $cells FROM model_runs FULL JOIN run_predictions USING (run_id) GROUP BY ALL)
