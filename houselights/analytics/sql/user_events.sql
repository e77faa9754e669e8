-- The plays, comments, gifts and purchases of known users in one list.
SELECT *, strptime(date::VARCHAR, '%Y%m%d') + to_minutes(hour * 60 + minute) AS moment
FROM (
    SELECT 'play' AS kind, uuid, date, hour, minute, 0 AS gift_price FROM play_events
    UNION ALL SELECT 'comment', uuid, date, hour, minute, 0 FROM comment_events
    UNION ALL SELECT 'gift', from_uuid, date, hour, minute, total_price FROM gift_events
    UNION ALL SELECT 'payment', uuid, date, hour, minute, 0 FROM payment_events WHERE money > 0
)
WHERE uuid <> '' AND date >= 20160717
