SELECT count(*) AS txns, count(*) FILTER (class = 1) AS frauds, count(*) FILTER (class = 0) AS normal,
       count(*) FILTER (class IS NULL) AS unlabelled, count(*) FILTER (class NOT IN (0, 1)) AS invalid,
       100 * frauds / nullif(txns, 0) AS fraud_pct
FROM card_txns
