SELECT DISTINCT message_id, update_id, txn_id, amount, class,
       (epoch_us(reported_at) - epoch_us(received_at)) / 1e6 AS delay_seconds
FROM txn_feed JOIN label_updates USING (txn_id)
WHERE class IN (0, 1) AND delay_seconds BETWEEN -86400 AND 7 * 86400
