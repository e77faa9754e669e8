SELECT load_date, date,
    CASE invoker_source
        WHEN 'pcweb' THEN '2' WHEN 'phone' THEN '13' WHEN 'pcclient' THEN '8'
        WHEN 'liveapp' THEN '14' WHEN 'mainapp' THEN '15' ELSE ''
    END AS bid,
    hour, minute,
    coalesce(gift_type, '') AS mode, coalesce(from_uid, '') AS from_uuid, coalesce(to_uid, '') AS to_uuid,
    if(gid >= 0, gid::VARCHAR, '') AS gid, coalesce(ip, '') AS ip,
    if(popularity_inc > 0, popularity_inc, 0) AS popularity_inc, if(total_price > 0, total_price, 0) AS total_price,
    CASE
        WHEN length(gift_type) > 5 OR length(from_uid) > 50 OR length(to_uid) > 50 OR length(ip) > 20 THEN 'too_long'
    END AS reason
FROM gift_minute_totals
