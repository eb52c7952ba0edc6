SELECT weekday_no, hour_no, count(*) AS txns, count(*) FILTER (class = 1) AS frauds,
       100 * frauds / txns AS fraud_pct
FROM (SELECT class, ("time".long % 604800 + 604800) % 604800 AS r,
             (r // 86400)::INTEGER AS weekday_no, (r % 86400 // 3600)::INTEGER AS hour_no
      FROM card_txns
      WHERE class IN (0, 1) AND "time".long IS NOT NULL)
GROUP BY CUBE (weekday_no, hour_no)
HAVING count(*) > 0
