SELECT txn_id, update_id, class AS verdict
FROM label_updates
WHERE class IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, update_id DESC) = 1
