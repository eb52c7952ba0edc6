SELECT txn_id, message_id, merchant_id, "time".long AS time_seconds, amount, versions
FROM ($latest_messages)
JOIN (SELECT txn_id, count(DISTINCT message_id) AS versions FROM txn_feed GROUP BY txn_id) USING (txn_id)
