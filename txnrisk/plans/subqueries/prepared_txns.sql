SELECT txn_id, $components, amount, class,
       if(amount > 0, ln(amount), 0)::DOUBLE AS amount_log, time_seconds, 0::DOUBLE AS is_weekend_approx
FROM ($repaired_txns)
