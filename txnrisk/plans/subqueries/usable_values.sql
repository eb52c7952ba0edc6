SELECT txn_id, class, split, unnest($feature_names) AS feature,
       unnest(range(1, 33))::INTEGER AS feature_no, unnest(features) AS value
FROM ($usable_txns)
