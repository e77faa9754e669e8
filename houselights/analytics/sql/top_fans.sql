WITH pairs AS (
    SELECT to_uuid, from_uuid, sum(total_price)::BIGINT AS gift_price, count(*) AS gift_num
    FROM gift_events
    WHERE from_uuid <> '' AND to_uuid <> ''
    GROUP BY ALL
)
SELECT to_uuid, (row_number() OVER (PARTITION BY to_uuid ORDER BY gift_price DESC, from_uuid))::INT AS fan_rank,
    from_uuid, gift_price, gift_num, gift_price / sum(gift_price) OVER (PARTITION BY to_uuid) AS share
FROM pairs
WHERE gift_price <> 0
QUALIFY fan_rank <= 10
