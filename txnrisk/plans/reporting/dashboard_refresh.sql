WITH selected_files AS ($entry_files), counts AS (
    SELECT manifest_id, if(grouping(amount_range) = 1, 'all', amount_range) AS band, count(*) AS txns, $cells
    FROM (SELECT *, coalesce($amount_band, 'unknown') AS amount_range FROM ($rows_after_headers))
    WHERE class IN (0, 1) AND prediction IN (0, 1)
    GROUP BY manifest_id, ROLLUP (amount_range)
)
SELECT *, 100 * (tp + tn) / txns AS accuracy_pct, if(tp = 0, 0, 100 * tp / (tp + fn)) AS recall_pct
FROM counts
