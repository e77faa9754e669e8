SELECT target, stat_date AS date, bid, url, pv, uv, entrypagecount, exitpagecount
FROM page_day
JOIN neighbour_pages USING (url)
WHERE stat_date BETWEEN 20161024 AND 20161030 AND bid IN ('9', '12')
