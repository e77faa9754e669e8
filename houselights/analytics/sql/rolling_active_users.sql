SELECT today.date,
    count(DISTINCT uuid) FILTER (visit.day = today.day) AS dau,
    count(DISTINCT uuid) FILTER (visit.day > today.day - 7) AS wau,
    count(DISTINCT uuid) AS mau,
    (SELECT count(*) FROM new_users WHERE new_users.date = today.date) AS new_users
FROM season_days today
LEFT JOIN user_days visit ON visit.day BETWEEN today.day - 29 AND today.day
GROUP BY today.date
