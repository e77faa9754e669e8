WITH gifts AS (
    SELECT *, sum(popularity_inc) OVER (PARTITION BY date, to_uuid) AS total FROM gift_events
)
SELECT date, ip, to_uuid, count(DISTINCT from_uuid) AS senders, count(*) AS gift_num,
    sum(popularity_inc)::BIGINT AS popularity, sum(popularity_inc) / nullif(total, 0) AS popularity_share
FROM gifts
WHERE date IS NOT NULL AND from_uuid <> '' AND to_uuid <> '' AND ip <> ''
GROUP BY date, ip, to_uuid, total
HAVING senders >= 5
