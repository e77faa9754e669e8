SELECT target, stat_date AS date, bid, pv, entrypagecount, exitpagecount, uv
FROM page_day
JOIN key_pages ON url = target
WHERE stat_date BETWEEN 20161024 AND 20161030 AND bid IN ('9', '12')
