WITH scored AS (SELECT DISTINCT * FROM run_predictions WHERE class IN (0, 1)), pairs AS (
    SELECT runs.run_id, ours.class, ours.prediction AS ours, theirs.prediction AS theirs
    FROM model_runs AS runs
    JOIN scored AS ours ON ours.run_id = runs.run_id
    JOIN scored AS theirs
      ON theirs.run_id = runs.baseline_run_id AND theirs.txn_id = ours.txn_id AND theirs.class = ours.class
)
SELECT run_id, baseline_run_id, count(class) AS paired,
       count(*) FILTER (class = 1 AND ours = 1) AS run_tp,
       count(*) FILTER (class = 1 AND theirs = 1) AS baseline_tp,
       count(*) FILTER (class = 0 AND ours = 1) AS run_fp,
       count(*) FILTER (class = 0 AND theirs = 1) AS baseline_fp,
       count(*) FILTER (ours = class AND theirs != class) AS only_run_right,
       count(*) FILTER (ours != class AND theirs = class) AS only_baseline_right,
       100 * (baseline_fp - run_fp) / nullif(baseline_fp, 0) AS fp_reduction_pct,
       (only_run_right - only_baseline_right) ^ 2 / nullif(only_run_right + only_baseline_right, 0)
           AS mcnemar
FROM model_runs LEFT JOIN pairs USING (run_id)
WHERE baseline_run_id IS NOT NULL
GROUP BY run_id, baseline_run_id
