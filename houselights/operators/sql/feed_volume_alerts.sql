WITH facts AS (
    SELECT 'plays' AS source, date, hour FROM play_events
    UNION ALL SELECT 'comments', date, hour FROM comment_events
    UNION ALL SELECT 'gifts', date, hour FROM gift_events
    UNION ALL SELECT 'payments', date, hour FROM payment_events
    UNION ALL SELECT 'live_views', date, hour FROM live_view_events
), history AS (
    SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date
    FROM generate_series(DATE '2016-07-17', DATE '2038-01-20', INTERVAL 1 DAY) days(day)
), reached AS (
    SELECT * FROM history WHERE date <= (SELECT date FROM history_ends WHERE kind = 'facts')
), calendar AS (
    SELECT *, unnest(range(24))::INT AS hour
    FROM (SELECT *, unnest(['plays', 'comments', 'gifts', 'payments', 'live_views']) AS source FROM reached)
    WHERE source <> 'live_views' OR date >= 20160801
), counted AS (
    SELECT source, day, date, hour, count(facts.date) AS row_count
    FROM calendar
    LEFT JOIN facts USING (source, date, hour)
    GROUP BY ALL
), compared AS (
    SELECT source, counted.date, hour, counted.row_count, median(earlier.row_count)::BIGINT AS usual_rows
    FROM (SELECT *, day - unnest(range(1, 8))::INT AS earlier_day FROM counted) counted
    JOIN (SELECT source, hour, day AS earlier_day, row_count FROM counted) earlier USING (source, hour, earlier_day)
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT *,
    CASE
        WHEN usual_rows > 1.5 * row_count AND usual_rows - row_count > 4 * sqrt(usual_rows) THEN 'drop'
        WHEN row_count > 1.5 * usual_rows AND row_count - usual_rows > 4 * sqrt(row_count) THEN 'surge'
    END AS alert
FROM compared
WHERE alert IS NOT NULL
