CASE WHEN NOT isfinite(amount) THEN NULL
     WHEN amount < 10 THEN 'under 10'
     WHEN amount < 50 THEN '10-50'
     WHEN amount < 100 THEN '50-100'
     WHEN amount < 500 THEN '100-500'
     WHEN amount >= 500 THEN '500+'
END
