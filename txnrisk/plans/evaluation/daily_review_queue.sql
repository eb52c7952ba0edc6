SELECT run_id, day_no,
       (row_number() OVER (PARTITION BY run_id, day_no ORDER BY fraud_score DESC, txn_id))::INTEGER
           AS queue_position,
       txn_id, merchant_id, amount, fraud_score
FROM (SELECT DISTINCT *, floor(time_seconds / 86400)::BIGINT AS day_no
      FROM run_predictions WHERE isfinite(time_seconds))
QUALIFY queue_position <= 20
