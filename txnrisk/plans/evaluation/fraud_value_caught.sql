SELECT run_id,
       coalesce(sum(paid) FILTER (class = 1 AND prediction = 1), 0) AS caught_amount,
       coalesce(sum(paid) FILTER (class = 1 AND prediction = 0), 0) AS missed_amount,
       coalesce(sum(paid) FILTER (class = 0 AND prediction = 1), 0) AS blocked_amount,
       if(caught_amount = 0, 0, 100 * caught_amount / (caught_amount + missed_amount)) AS value_recall_pct,
       max(paid) FILTER (class = 1 AND prediction = 0) AS largest_miss
FROM (SELECT DISTINCT *, if(amount > 0 AND isfinite(amount), amount, NULL) AS paid
      FROM run_predictions WHERE class IN (0, 1))
GROUP BY run_id
