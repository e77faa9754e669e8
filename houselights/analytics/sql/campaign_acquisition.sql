WITH joiners AS (
    SELECT uuid, min(date) AS date, strptime(min(date)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM campaign_daily_summary
    GROUP BY uuid
)
SELECT joiners.date, if(new_users.date = joiners.date, 'new', 'existing') AS origin,
    count(DISTINCT uuid) AS user_count,
    count(DISTINCT uuid) FILTER (visit.day > joiners.day) AS returned_users,
    sum(money)::BIGINT AS money_7d
FROM joiners
JOIN new_users USING (uuid)
JOIN user_days visit USING (uuid)
WHERE visit.day BETWEEN joiners.day AND joiners.day + 7
GROUP BY 1, 2
