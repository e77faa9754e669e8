-- The active weeks of known users, each named by its first day.
SELECT uuid, day - ((day - DATE '2016-07-17') % 7)::INT AS week, count(*) AS active_days, sum(money) AS money
FROM user_days
WHERE date <= (SELECT date FROM last_active_day)
GROUP BY ALL
