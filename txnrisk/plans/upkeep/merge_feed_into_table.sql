SELECT *, 'kept' AS merge_action FROM card_txns ANTI JOIN txn_feed USING (txn_id)
UNION ALL BY NAME
SELECT latest.* EXCLUDE (message_id, received_at), stored.class,
       if(stored.txn_id IS NULL, 'inserted', 'updated') AS merge_action
FROM ($latest_messages) AS latest LEFT JOIN card_txns AS stored ON stored.txn_id = latest.txn_id
