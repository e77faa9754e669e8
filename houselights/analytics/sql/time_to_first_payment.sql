WITH ending AS (
    SELECT coalesce(max(date), 20160717) AS date FROM history_ends WHERE kind = 'visits and payments'
), visitors AS (
    SELECT uuid, day, CASE WHEN gift_num > 0 THEN 'gifted' WHEN barrage_num > 0 THEN 'commented' ELSE 'watched' END AS step
    FROM user_days
    WHERE date <= (SELECT date FROM ending)
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY day) = 1
), buyers AS (
    SELECT uuid, strptime(min(date)::VARCHAR, '%Y%m%d')::DATE AS paid_on
    FROM payment_events
    WHERE money > 0 AND date <= (SELECT date FROM ending)
    GROUP BY uuid
), followed AS (
    SELECT step, paid_on,
        greatest(coalesce(paid_on, (SELECT strptime(date::VARCHAR, '%Y%m%d')::DATE FROM ending)) - day, 0)::INT AS days
    FROM visitors
    LEFT JOIN buyers USING (uuid)
), points AS (
    SELECT step AS first_visit, point.days, count(*) AS waiting,
        count(paid_on) FILTER (followed.days = point.days) AS first_payers
    FROM (SELECT DISTINCT step, days FROM followed) point
    JOIN followed USING (step)
    WHERE followed.days >= point.days
    GROUP BY 1, 2
)
SELECT *, 1 - product(1 - first_payers / waiting) OVER (PARTITION BY first_visit ORDER BY days) AS paid_share
FROM points
