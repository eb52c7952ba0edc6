WITH events AS (
    SELECT txn_id, 'stored' AS source, NULL::BIGINT AS source_id, NULL AS valid_from,
           {merchant_id: merchant_id, time_seconds: time.long, amount: amount} AS payment, class
    FROM card_txns
    UNION ALL
    SELECT DISTINCT ON (message_id) txn_id, 'message', message_id, received_at,
           {merchant_id: merchant_id, time_seconds: time.long, amount: amount}, NULL
    FROM txn_feed
    UNION ALL
    SELECT DISTINCT txn_id, 'verdict', update_id, reported_at, NULL, class
    FROM label_updates
    WHERE class IN (0, 1)
      AND txn_id IN (SELECT txn_id FROM card_txns UNION SELECT txn_id FROM txn_feed)
)
SELECT txn_id, row_number() OVER so_far AS version_no, source, source_id, valid_from,
       lead(valid_from) OVER so_far AS valid_to,
       (last_value(payment IGNORE NULLS) OVER so_far).merchant_id AS merchant_id,
       (last_value(payment IGNORE NULLS) OVER so_far).time_seconds AS time_seconds,
       (last_value(payment IGNORE NULLS) OVER so_far).amount AS amount,
       last_value(class IGNORE NULLS) OVER so_far AS class
FROM events
WINDOW so_far AS (PARTITION BY txn_id ORDER BY valid_from NULLS FIRST, source, source_id)
