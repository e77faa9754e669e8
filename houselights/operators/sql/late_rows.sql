SELECT source, date, load_date,
    date_diff('day', strptime(printf('%08d', date), '%Y%m%d'), strptime(load_date::VARCHAR, '%Y%m%d'))::INT AS days_late,
    count(*) AS row_count
FROM (
    SELECT 'plays' AS source, date, load_date FROM play_events
    UNION ALL
    SELECT 'gifts', date, load_date FROM gift_events
)
WHERE date <> load_date
GROUP BY source, date, load_date
