$prepared_txns
