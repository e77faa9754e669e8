WITH filled AS (
    SELECT 'plays' AS source, date, hour FROM play_events
    UNION SELECT 'comments', date, hour FROM comment_events
    UNION SELECT 'gifts', date, hour FROM gift_events
    UNION SELECT 'payments', date, hour FROM payment_events
    UNION SELECT 'live_views', date, hour FROM live_view_events
), moments AS (
    SELECT source, unnest(generate_series(
        if(source = 'live_views', TIMESTAMP '2016-08-01', TIMESTAMP '2016-07-17'),
        TIMESTAMP '2016-08-20 23:00:00',
        INTERVAL 1 HOUR
    )) AS moment
    FROM (SELECT unnest(['plays', 'comments', 'gifts', 'payments', 'live_views']) AS source)
), empty AS (
    SELECT *, moment - to_hours(row_number() OVER (PARTITION BY source ORDER BY moment)) AS run
    FROM (SELECT *, strftime(moment, '%Y%m%d')::INT AS date, hour(moment)::INT AS hour FROM moments)
    ANTI JOIN filled USING (source, date, hour)
)
SELECT source, min(date) AS date, arg_min(hour, moment) AS hour, count(*)::INT AS gap_hours
FROM empty
GROUP BY source, run
