-- The day with which the history of each kind of row ends: the last one that is not nearly empty, within the stretch of
-- time that has the most rows. Stretches are parted by over a year without any.
WITH dated AS (
    SELECT 'visits' AS kind, date FROM user_daily_summary
    UNION ALL SELECT 'visits and payments', date FROM user_daily_summary
    UNION ALL SELECT unnest(['facts', 'visits and payments']), date FROM payment_events
    UNION ALL SELECT unnest(['facts', 'live views']), date FROM live_view_events
    UNION ALL SELECT 'facts', date FROM play_events
    UNION ALL SELECT 'facts', date FROM comment_events
    UNION ALL SELECT 'facts', date FROM gift_events
), daily AS (
    SELECT kind, date, count(*) AS n, try_strptime(date::VARCHAR, '%Y%m%d')::DATE AS day
    FROM dated
    WHERE date BETWEEN 20160717 AND 20380120 AND day IS NOT NULL
    GROUP BY kind, date
), stretched AS (
    SELECT *, count(*) FILTER (silence > 366) OVER (PARTITION BY kind ORDER BY date) AS stretch
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY kind ORDER BY date) AS silence FROM daily)
), weighed AS (
    SELECT *, sum(n) OVER alike AS total, sum(n * n) OVER alike AS squares
    FROM stretched
    WINDOW alike AS (PARTITION BY kind, stretch)
)
SELECT kind, date
FROM weighed
WHERE 100 * n * total >= squares
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY total DESC, stretch, date DESC) = 1
