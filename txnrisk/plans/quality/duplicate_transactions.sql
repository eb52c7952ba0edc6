SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, count(*) AS copies, amount,
       count(DISTINCT class) FILTER (class IN (0, 1)) = 2 AS label_conflict
FROM card_txns
GROUP BY merchant_id, "time", $components, amount
HAVING count(*) > 1
