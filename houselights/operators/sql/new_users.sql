SELECT uuid, date
FROM user_daily_summary today
WHERE uuid <> '' AND uuid NOT IN (SELECT uuid FROM user_daily_summary earlier WHERE earlier.date < today.date)
