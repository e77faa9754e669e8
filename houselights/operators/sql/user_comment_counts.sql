SELECT date, uuid, count(*) AS barrage_num FROM comment_events GROUP BY ALL
