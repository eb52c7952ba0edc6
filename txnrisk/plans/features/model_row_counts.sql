SELECT count(*) AS total,
       count(*) FILTER (card_txns.class = 1) AS fraud,
       count(*) FILTER (card_txns.class = 0) AS normal,
       count(split) AS usable,
       count(*) FILTER (split = 'train') AS training,
       count(*) FILTER (split = 'test') AS test
FROM card_txns LEFT JOIN ($usable_txns) USING (txn_id)
