SELECT txn_id, class,
       [$components, amount, amount_log, time_seconds, is_weekend_approx]::DOUBLE[] AS features
FROM ($prepared_txns)
