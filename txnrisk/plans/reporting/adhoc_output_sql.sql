SELECT run_id, model_name, if(caught = 0, 0, 100 * caught / flagged) AS precision_pct,
       if(caught = 0, 0, 100 * caught / frauds) AS recall_pct, flagged, flagged_amount
FROM ($run_counts) LEFT JOIN model_runs USING (run_id)
