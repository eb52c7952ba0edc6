SELECT txn_id, stored.class AS old_class, coalesce(verdict, stored.class) AS class, update_id,
       CASE WHEN verdict IS NULL THEN 'none'
            WHEN stored.class IS NULL THEN 'filled'
            WHEN stored.class = verdict THEN 'confirmed'
            ELSE 'changed'
       END AS label_change
FROM card_txns AS stored LEFT JOIN ($verdicts) USING (txn_id)
