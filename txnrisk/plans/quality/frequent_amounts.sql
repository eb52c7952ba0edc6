SELECT class, amount, (sum(count(*)) OVER (PARTITION BY class))::BIGINT AS class_txns,
       count(*) AS approx_txns
FROM card_txns
WHERE class IN (0, 1) AND isfinite(amount)
GROUP BY class, amount
QUALIFY 100 * approx_txns >= class_txns
