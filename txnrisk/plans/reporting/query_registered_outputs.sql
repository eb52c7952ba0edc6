SELECT run_id,
       CASE WHEN class = 1 THEN if(prediction = 1, 'caught', 'missed')
            WHEN class = 0 THEN if(prediction = 1, 'false_alarm', 'cleared')
            ELSE 'unlabelled'
       END AS outcome,
       count(*) AS txns, avg(amount) FILTER (isfinite(amount)) AS avg_amount,
       max(amount) FILTER (isfinite(amount)) AS max_amount, run_accuracy
FROM (SELECT *, avg(if(class = prediction, 100, 0)) OVER (PARTITION BY run_id) AS run_accuracy
      FROM run_predictions)
GROUP BY ALL
