SELECT target, direction, url_2, sum(pv)::BIGINT AS pv FROM page_flows GROUP BY ALL
