SELECT ref_url AS page, url AS next_page, sum(pv)::BIGINT AS pv
FROM page_edge_day
WHERE ref_url IS NOT NULL AND url IS NOT NULL AND pv > 0
GROUP BY ALL
