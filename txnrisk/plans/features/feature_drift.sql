WITH all_values AS (
    SELECT side, unnest(($feature_names)[1:29]) AS feature, unnest([$components, amount]) AS value
    FROM (SELECT 'old' AS side, * FROM ($repaired_txns)
          UNION ALL BY NAME
          SELECT DISTINCT 'new' AS side, * FROM ($repaired_feed))
), finite AS (
    SELECT * FROM all_values WHERE isfinite(value)
), edges AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM finite WHERE side = 'old' GROUP BY ALL)
), binned AS (
    SELECT feature, side, coalesce(len(list_filter(cuts, lambda edge: edge < value)), 0) AS bin
    FROM finite LEFT JOIN edges USING (feature)
), shares AS (
    SELECT feature, count(*) FILTER (side = 'old') AS old_count, count(*) FILTER (side = 'new') AS new_count,
           (old_count + 0.5::DOUBLE) / (sum(old_count) OVER (PARTITION BY feature) + 5) AS old_share,
           (new_count + 0.5::DOUBLE) / (sum(new_count) OVER (PARTITION BY feature) + 5) AS new_share
    FROM (SELECT feature, unnest(range(10)) AS bin FROM (SELECT unnest(($feature_names)[1:29]) AS feature))
    LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin
)
SELECT feature, sum(old_count)::BIGINT AS old_values, sum(new_count)::BIGINT AS new_values,
       if(old_values > 0 AND new_values > 0, sum((new_share - old_share) * ln(new_share / old_share)), NULL)
           AS psi
FROM shares
GROUP BY feature
