WITH cohorts AS (
    SELECT uuid, min(date) AS cohort_date, min(day) AS cohort_day FROM user_days GROUP BY uuid
)
SELECT cohort_date, (season_days.day - cohort_day)::INT AS day_offset, count(*) AS cohort_size,
    count(visit.uuid) AS active_users, count(visit.uuid) / count(*) AS retention
FROM cohorts
JOIN season_days ON season_days.day >= cohort_day
LEFT JOIN user_days visit ON visit.uuid = cohorts.uuid AND visit.day = season_days.day
GROUP BY 1, 2
