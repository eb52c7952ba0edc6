SELECT * FROM txn_feed
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC, message_id DESC) = 1
