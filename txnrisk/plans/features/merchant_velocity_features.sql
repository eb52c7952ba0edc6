WITH timed AS (
    SELECT txn_id, merchant_id, "time".long AS t, if(amount > 0 AND isfinite(amount), amount, 0) AS paid
    FROM card_txns
    WHERE merchant_id IS NOT NULL AND "time".long IS NOT NULL
), measured AS (
    SELECT txn_id, count(*) OVER last_hour AS txns_last_hour,
           coalesce(sum(paid) OVER last_hour, 0) AS amount_last_hour,
           t - max(t) OVER earlier AS seconds_since_last
    FROM timed
    WINDOW last_hour AS (PARTITION BY merchant_id ORDER BY t RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
           earlier AS (PARTITION BY merchant_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT txn_id, txns_last_hour, amount_last_hour, seconds_since_last
FROM card_txns LEFT JOIN measured USING (txn_id)
