WITH watched AS (
    SELECT date, uuid, count(*) AS vv_num
    FROM play_events
    WHERE uuid <> '' AND source_id IN (SELECT channel_id FROM live_channel WHERE activity_id = '1000064')
    GROUP BY ALL
), commented AS (
    SELECT date, uuid, count(*) AS barrage_num FROM comment_events WHERE activity_id = '1000064' GROUP BY ALL
), gifted AS (
    SELECT date, from_uuid AS uuid, count(*) AS gift_num, sum(total_price) AS gift_price
    FROM gift_events
    WHERE to_uuid IN (SELECT uid FROM live_directory WHERE kind = 'actor')
    GROUP BY ALL
), paid AS (
    SELECT date, uuid, sum(money) AS money FROM payment_events GROUP BY ALL
)
SELECT date, uuid, coalesce(COLUMNS(['vv_num', 'barrage_num', 'gift_num', 'gift_price', 'money']), 0)::BIGINT
FROM watched
FULL JOIN commented USING (date, uuid)
FULL JOIN gifted USING (date, uuid)
LEFT JOIN paid USING (date, uuid)
WHERE date >= 20160717
