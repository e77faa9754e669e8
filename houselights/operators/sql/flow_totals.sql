SELECT target, 20161024 AS start_date, 20161030 AS end_date,
    coalesce(sum(pv) FILTER (direction = 'source'), 0)::BIGINT AS inbound_pv,
    coalesce(sum(pv) FILTER (direction = 'destination'), 0)::BIGINT AS outbound_pv
FROM key_pages
LEFT JOIN page_flows USING (target)
GROUP BY target
