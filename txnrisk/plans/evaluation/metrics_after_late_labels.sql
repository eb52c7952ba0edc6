WITH scored AS (SELECT DISTINCT * FROM run_predictions)
SELECT *, $precision_and_recall
FROM (SELECT run_id, basis, $cells
      FROM (SELECT run_id, 'at_run' AS basis, class, prediction FROM scored
            UNION ALL
            SELECT run_id, 'latest', coalesce(verdict, class), prediction
            FROM scored LEFT JOIN ($verdicts) USING (txn_id))
      GROUP BY ALL)
