SELECT load_date, strftime(ctime, '%Y%m%d')::INT AS date, hour(ctime)::INT AS hour, minute(ctime)::INT AS minute,
    invoker_source, gift_type, from_uid, to_uid, gid, ip,
    sum(popularity_inc)::BIGINT AS popularity_inc, sum(total_price)::BIGINT AS total_price
FROM gift_eventlist
GROUP BY ALL
