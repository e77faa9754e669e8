SELECT target, stat_date AS date, bid, vid, vv, vid_title
FROM video_day
JOIN neighbour_videos USING (vid)
WHERE stat_date BETWEEN 20161024 AND 20161030 AND bid IN ('iphone', 'android')
