SELECT target, date, bid, page AS ref, target AS url, uv, pv, url_1, vid_title, url_2
FROM page_flows
WHERE direction = 'source'
