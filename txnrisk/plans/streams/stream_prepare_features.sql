SELECT DISTINCT message_id, txn_id,
       [$components, amount, if(amount > 0, ln(amount), 0), time_seconds, 0]::DOUBLE[] AS features
FROM ($repaired_feed)
WHERE len(list_filter(features, lambda x: isfinite(x))) = 32
