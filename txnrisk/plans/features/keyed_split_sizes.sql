SELECT split, class, count(*) AS txns, 100 * count(*) / sum(count(*)) OVER (PARTITION BY class) AS class_pct,
       min(txn_id) AS min_txn_id, max(txn_id) AS max_txn_id
FROM ($usable_txns)
GROUP BY split, class
