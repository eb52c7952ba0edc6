WITH dated AS (
    SELECT txn_id, merchant_id, class, floor("time".long / 86400)::BIGINT AS day_no
    FROM card_txns
    WHERE merchant_id IS NOT NULL AND "time".long IS NOT NULL
), measured AS (
    SELECT txn_id, count(*) FILTER (class IN (0, 1)) OVER settled AS past_txns,
           count(*) FILTER (class = 1) OVER settled AS past_frauds
    FROM dated
    WINDOW settled AS (
        PARTITION BY merchant_id ORDER BY day_no RANGE BETWEEN 35 PRECEDING AND 8 PRECEDING)
)
SELECT txn_id, past_txns, past_frauds, 100 * past_frauds / nullif(past_txns, 0) AS past_fraud_pct
FROM card_txns LEFT JOIN measured USING (txn_id)
