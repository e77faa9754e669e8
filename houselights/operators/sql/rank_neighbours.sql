WITH moves AS (
    SELECT 'source' AS direction, url AS target, stat_date AS date, bid, ref_url AS page, uv, pv FROM page_edge_day
    UNION ALL
    SELECT 'destination', ref_url, stat_date, bid, url, uv, pv FROM page_edge_day
)
SELECT *, rank() OVER (PARTITION BY direction, target, date, bid ORDER BY pv DESC NULLS LAST) AS pv_rank
FROM moves
JOIN key_pages USING (target)
WHERE date BETWEEN 20161024 AND 20161030 AND bid IN ('9', '12')
