WITH delays AS (
    SELECT verdict AS class,
           floor((epoch_us(reported_at) - epoch_us(received_at)) / 86400e6)::BIGINT AS delay_days
    FROM ($verdicts)
    JOIN (SELECT DISTINCT update_id, reported_at FROM label_updates) USING (update_id)
    JOIN (SELECT txn_id, min(received_at) AS received_at FROM txn_feed GROUP BY txn_id) USING (txn_id)
)
SELECT DISTINCT class, delay_days, count(*) OVER (PARTITION BY class, delay_days) AS txns,
       100 * cume_dist() OVER (PARTITION BY class ORDER BY delay_days) AS known_pct
FROM delays
