WITH names AS (
    SELECT unnest($feature_names || ['class']) AS name, unnest(range(1, 34)) AS position
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, a.position AS i, b.position AS j
    FROM names AS a JOIN names AS b ON a.position < b.position
)
SELECT column_a, column_b,
       if(min(x[i]) < max(x[i]) AND min(x[j]) < max(x[j]), corr(x[i], x[j]), NULL) AS correlation
FROM pairs LEFT JOIN (SELECT features || [class::DOUBLE] AS x FROM ($usable_txns)) ON true
GROUP BY column_a, column_b
