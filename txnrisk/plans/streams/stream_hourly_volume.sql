SELECT floor("time".long / 3600)::BIGINT AS hour_no, count(*) AS messages,
       coalesce(sum(amount) FILTER (amount > 0 AND isfinite(amount)), 0) AS amount_total,
       count(*) FILTER (epoch_us(received_at) > ("time".long::HUGEINT + 1704067200 + 3600) * 1000000)
           AS late_messages
FROM (SELECT DISTINCT * FROM txn_feed)
WHERE "time".long IS NOT NULL
GROUP BY ALL
