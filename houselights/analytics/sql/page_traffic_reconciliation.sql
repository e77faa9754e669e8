SELECT stat_date AS date, bid, url, page_pv, inbound_pv,
    CASE
        WHEN page_pv IS NULL THEN 'no_page_row'
        WHEN inbound_pv IS NULL THEN 'no_inbound'
        WHEN 10 * abs(page_pv - inbound_pv) > greatest(page_pv, inbound_pv) THEN 'mismatch'
    END AS status
FROM (SELECT stat_date, bid, url, coalesce(sum(pv), 0)::BIGINT AS page_pv FROM page_day GROUP BY ALL)
FULL JOIN (SELECT stat_date, bid, url, coalesce(sum(pv), 0)::BIGINT AS inbound_pv FROM page_edge_day GROUP BY ALL)
    USING (stat_date, bid, url)
WHERE bid IS NOT NULL AND url IS NOT NULL AND status IS NOT NULL
