SELECT date, load_date, bid, count(*) AS plays, count(*) FILTER (uuid <> '') AS identified_plays
FROM play_events
WHERE date BETWEEN 20160801 AND 20160807
GROUP BY ALL
