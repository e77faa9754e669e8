SELECT target, date, bid, target AS ref, page AS url, uv, pv, url_1, vid_title, url_2
FROM page_flows
WHERE direction = 'destination'
