WITH flagged AS (
    SELECT run_id, fraud_score,
           count(*) FILTER (class = 1) OVER falling AS caught,
           count(*) FILTER (class = 0) OVER falling AS alarms,
           count(*) FILTER (class = 1) OVER run AS frauds,
           count(*) FILTER (class = 0) OVER run AS normal
    FROM run_predictions
    WHERE class IN (0, 1)
    WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY fraud_score DESC)
)
SELECT run_id, min(fraud_score) FILTER (50 * alarms < normal) AS threshold,
       coalesce(arg_min(caught, fraud_score) FILTER (50 * alarms < normal), 0) AS tp,
       coalesce(arg_min(alarms, fraud_score) FILTER (50 * alarms < normal), 0) AS fp,
       if(tp = 0, 0, 100 * tp / frauds) AS recall_pct, 100 * fp / normal AS false_positive_pct
FROM flagged
WHERE normal > 0
GROUP BY run_id, frauds, normal
