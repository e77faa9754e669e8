SELECT date, from_uuid AS uuid, count(*) AS gift_num, sum(total_price)::BIGINT AS gift_price
FROM gift_events
GROUP BY ALL
