SELECT date, storable_profiles.*
FROM (SELECT uuid, min(date) AS date FROM campaign_daily_summary GROUP BY uuid)
JOIN storable_profiles USING (uuid)
