SELECT txn_id, merchant_id, "time".long AS time_seconds, amount FROM card_txns WHERE class = 1
