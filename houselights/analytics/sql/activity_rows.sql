SELECT coalesce(listed.activity_id, '-1') AS activity_id, date, uuid, 'play' AS kind
FROM play_events
LEFT JOIN (SELECT DISTINCT * FROM live_channel WHERE activity_id IS NOT NULL) listed ON channel_id = source_id
WHERE date >= 20160717
UNION ALL
SELECT activity_id, date, uuid, 'comment' FROM comment_events
