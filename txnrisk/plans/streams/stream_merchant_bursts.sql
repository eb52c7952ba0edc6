WITH payments AS (
    SELECT DISTINCT merchant_id, txn_id, "time".long AS t
    FROM txn_feed
    WHERE merchant_id IS NOT NULL AND "time".long IS NOT NULL
), gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY merchant_id ORDER BY t) AS gap FROM payments
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY merchant_id ORDER BY t) AS burst FROM gaps
)
SELECT merchant_id, min(t) AS first_second, max(t) AS last_second, count(*) AS events
FROM numbered
GROUP BY merchant_id, burst
HAVING count(*) >= 3
