WITH starts AS (
    SELECT *, if(lag(day) OVER (PARTITION BY uuid ORDER BY day) = day - 1, NULL, day) AS start FROM user_days
), streaks AS (
    SELECT *, day - max(start) OVER (PARTITION BY uuid ORDER BY day) + 1 AS streak FROM starts
)
SELECT uuid, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS active_days,
    max(streak)::INT AS longest_streak, sum(COLUMNS(['vv_num', 'barrage_num', 'gift_num', 'gift_price', 'money']))::BIGINT
FROM streaks
GROUP BY uuid
