SELECT *,
       coalesce(100 * sum(caught) OVER week / nullif(sum(frauds) OVER week, 0), 0) AS recall_7d_pct,
       coalesce(100 * sum(caught) OVER week / nullif(sum(flagged) OVER week, 0), 0) AS precision_7d_pct
FROM (SELECT run_id, floor(time_seconds / 86400)::BIGINT AS day_no, $detections
      FROM run_predictions
      WHERE class IN (0, 1) AND isfinite(time_seconds)
      GROUP BY ALL)
WINDOW week AS (PARTITION BY run_id ORDER BY day_no RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
