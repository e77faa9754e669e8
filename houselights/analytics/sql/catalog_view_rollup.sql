SELECT CASE grouping(cid, pid) WHEN 0 THEN 'collection' WHEN 1 THEN 'class' ELSE 'total' END AS level,
    stat_date AS date, cid, pid, coalesce(sum(vv), 0)::BIGINT AS vv, count(DISTINCT vid) AS videos
FROM video_day
LEFT JOIN video_catalog USING (vid)
GROUP BY stat_date, ROLLUP (cid, pid)
