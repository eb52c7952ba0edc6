SELECT class, count(*) AS txns, min(amount) AS min_amount,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.9) AS p90,
       quantile_cont(amount, 0.99) AS p99, max(amount) AS max_amount
FROM card_txns
WHERE class IN (0, 1) AND isfinite(amount)
GROUP BY class
