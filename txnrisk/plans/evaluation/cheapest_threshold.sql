WITH payments AS (
    SELECT DISTINCT *, if(class = 1 AND amount > 0 AND isfinite(amount), amount, 0) AS at_stake
    FROM run_predictions
    WHERE class IN (0, 1)
), choices AS (
    SELECT run_id, fraud_score AS threshold, count(*) OVER falling AS flagged,
           count(*) FILTER (class = 1) OVER falling AS caught,
           round(sum(at_stake) OVER falling - 5 * count(*) OVER falling, 2) AS saving
    FROM payments
    WINDOW falling AS (PARTITION BY run_id ORDER BY fraud_score DESC)
    UNION ALL
    SELECT run_id, NULL, 0, 0, 0 FROM payments
)
SELECT * FROM choices
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY saving DESC, flagged) = 1
