WITH ranked AS (
    SELECT *, (10 * (row_number() OVER (PARTITION BY run_id ORDER BY fraud_score DESC, txn_id) - 1)
               // count(*) OVER (PARTITION BY run_id) + 1)::INTEGER AS decile
    FROM (SELECT DISTINCT * FROM run_predictions WHERE class IN (0, 1))
)
SELECT *,
       100 * sum(frauds) OVER (PARTITION BY run_id ORDER BY decile) / nullif(sum(frauds) OVER run, 0)
           AS cumulative_recall_pct,
       frauds / txns / nullif(sum(frauds) OVER run / sum(txns) OVER run, 0) AS lift
FROM (SELECT run_id, decile, count(*) AS txns, count(*) FILTER (class = 1) AS frauds,
             min(fraud_score) AS min_score
      FROM ranked GROUP BY ALL)
WINDOW run AS (PARTITION BY run_id)
