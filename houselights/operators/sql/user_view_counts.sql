SELECT date, uuid, count(*) AS vv_num FROM play_events WHERE uuid <> '' GROUP BY ALL
