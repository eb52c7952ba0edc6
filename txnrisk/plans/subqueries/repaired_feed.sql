SELECT * EXCLUDE ("time") REPLACE (
           if(regexp_full_match(trim(v9, ' '), $number_pattern), TRY_CAST(v9 AS DOUBLE), NULL) AS v9,
           if(regexp_full_match(trim(v22, ' '), $number_pattern), TRY_CAST(v22 AS DOUBLE), NULL) AS v22),
       "time".long AS time_seconds
FROM txn_feed
