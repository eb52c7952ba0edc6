SELECT run_id, $amount_band AS band, $detections, if(caught = 0, 0, 100 * caught / frauds) AS recall_pct
FROM run_predictions
GROUP BY run_id, band
