SELECT date, if(grouping(platform) = 1, 'all', platform) AS bid,
    count(*) FILTER (kind = 'play') AS plays,
    count(*) FILTER (kind = 'comment') AS comments,
    count(*) FILTER (kind = 'view') AS live_views,
    coalesce(sum(amount) FILTER (kind = 'gift'), 0)::BIGINT AS gift_price,
    coalesce(sum(amount) FILTER (kind = 'payment'), 0)::BIGINT AS money,
    count(DISTINCT nullif(uuid, '')) AS user_count
FROM (
    SELECT 'play' AS kind, date, coalesce(bid, '') AS platform, uuid, 0 AS amount FROM play_events
    UNION ALL SELECT 'comment', date, bid, uuid, 0 FROM comment_events
    UNION ALL SELECT 'view', date, bid::VARCHAR, uuid, 0 FROM live_view_events
    UNION ALL SELECT 'gift', date, bid, from_uuid, total_price FROM gift_events
    UNION ALL SELECT 'payment', date, bid, uuid, money FROM payment_events
)
WHERE date >= 20160717
GROUP BY GROUPING SETS ((date, platform), (date))
