count(*) AS txns, count(*) FILTER (class = 1) AS frauds, count(*) FILTER (prediction = 1) AS flagged,
count(*) FILTER (class = 1 AND prediction = 1) AS caught
