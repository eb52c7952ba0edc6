SELECT txn_id, coalesce(whole, numbers[1]) AS time_seconds,
       CASE WHEN whole IS NOT NULL THEN 'long' WHEN numbers[1] IS NOT NULL THEN 'text' ELSE 'none' END
           AS time_source,
       if(time_seconds - 604800 * floor(time_seconds / 604800) >= 432000, 1, 0)::DOUBLE AS is_weekend
FROM (SELECT txn_id, "time".long::DOUBLE AS whole, ["time".string] AS fields, $numbers_of_fields AS numbers
      FROM card_txns)
