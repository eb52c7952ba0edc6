SELECT *, rank() OVER (ORDER BY frauds DESC) AS fraud_rank,
       100 * sum(frauds) OVER (ORDER BY frauds DESC) / nullif(sum(frauds) OVER (), 0)
           AS cumulative_fraud_pct
FROM (SELECT merchant_id, count(*) AS txns, count(*) FILTER (class = 1) AS frauds,
             100 * frauds / txns AS fraud_pct,
             coalesce(sum(amount) FILTER (class = 1 AND amount > 0 AND isfinite(amount)), 0) AS fraud_amount
      FROM card_txns
      WHERE class IN (0, 1) AND merchant_id IS NOT NULL
      GROUP BY merchant_id)
