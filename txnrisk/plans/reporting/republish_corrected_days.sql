WITH scored AS (
    SELECT run_id, prediction, class AS first_class, coalesce(verdict, class) AS corrected_class,
           CASE WHEN isfinite(time_seconds) THEN floor(time_seconds / 86400)::BIGINT END AS day_no
    FROM run_predictions LEFT JOIN ($verdicts) USING (txn_id)
), published AS (
    SELECT *, 1 AS edition, first_class AS class FROM scored
    UNION ALL
    SELECT *, 2, corrected_class FROM scored
)
SELECT run_id, edition, day_no,
       count(*) AS txns,
       count(*) FILTER (class = 1) AS frauds,
       count(*) FILTER (prediction = 1) AS flagged,
       count(*) FILTER (class = 1 AND prediction = 1) AS caught,
       bool_or(class IS DISTINCT FROM first_class) AS rewritten
FROM published
GROUP BY ALL
