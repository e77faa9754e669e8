SELECT target, min(vid) AS vid, vid_title
FROM page_flows
JOIN video_catalog USING (vid_title)
WHERE url_1 IN ('点播', '离线播放')
GROUP BY ALL
