SELECT target, direction, url_1, sum(pv)::BIGINT AS pv FROM page_flows GROUP BY ALL
