SELECT day_no, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(DISTINCT message_id) FILTER (no_time) AS bad_time,
       count(DISTINCT message_id) FILTER (no_component) AS bad_component,
       count(DISTINCT message_id) FILTER (no_amount) AS bad_amount,
       count(DISTINCT message_id) FILTER (no_time OR no_component OR no_amount) AS unscorable
FROM (SELECT message_id, floor((epoch_us(received_at) - 1704067200000000) / 86400e6)::BIGINT AS day_no,
             time_seconds IS NULL AS no_time,
             len(list_filter([$components], lambda x: isfinite(x))) < 28 AS no_component,
             isfinite(amount) IS NOT TRUE AS no_amount
      FROM ($repaired_feed))
GROUP BY day_no
