WITH usable AS ($usable_txns), tested AS (
    SELECT class,
           EXISTS (SELECT 1 FROM usable AS other
                   WHERE other.split = 'train' AND other.features = own.features) AS seen,
           EXISTS (SELECT 1 FROM usable AS other
                   WHERE other.split = 'train' AND other.features = own.features
                     AND other.class <> own.class) AS contradicted
    FROM usable AS own
    WHERE split = 'test'
)
SELECT class, count(*) AS test_txns, count(*) FILTER (seen) AS seen_txns,
       count(*) FILTER (contradicted) AS contradicted_txns, 100 * seen_txns / test_txns AS seen_pct
FROM tested
GROUP BY class
