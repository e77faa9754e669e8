WITH paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY uuid ORDER BY moment) > INTERVAL 30 MINUTE AS after_pause
    FROM user_events
    WHERE kind <> 'payment'
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY uuid ORDER BY moment) AS session FROM paused
)
SELECT uuid, min(moment) AS session_start, max(moment) AS session_end,
    count(*) FILTER (kind = 'play') AS plays,
    count(*) FILTER (kind = 'comment') AS comments,
    count(*) FILTER (kind = 'gift') AS gifts,
    sum(gift_price)::BIGINT AS gift_price
FROM numbered
GROUP BY uuid, session
