count(*) FILTER (class = 1 AND prediction = 1) AS tp,
count(*) FILTER (class = 0 AND prediction = 1) AS fp,
count(*) FILTER (class = 1 AND prediction = 0) AS fn,
count(*) FILTER (class = 0 AND prediction = 0) AS tn
