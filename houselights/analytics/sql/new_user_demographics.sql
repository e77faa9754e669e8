WITH dated AS (
    SELECT *, strptime(date::VARCHAR, '%Y%m%d') AS day,
        CASE WHEN regexp_full_match(birthday, '\d{4}-\d{2}-\d{2}') THEN try_strptime(birthday, '%Y-%m-%d') END AS born
    FROM new_user_profiles
    JOIN (SELECT uuid, sum(money) AS money FROM user_daily_summary GROUP BY uuid) USING (uuid)
), aged AS (
    SELECT *, year(day) - year(born) - (strftime(day, '%m%d') < strftime(born, '%m%d'))::INT AS years FROM dated
)
SELECT coalesce(province, '') AS province, coalesce(sex, '') AS sex,
    CASE
        WHEN born IS NULL OR born > day THEN 'unknown'
        WHEN years < 18 THEN 'under_18' WHEN years < 25 THEN '18_24' WHEN years < 35 THEN '25_34' ELSE '35_plus'
    END AS age_band,
    count(*) AS user_count, count(*) FILTER (is_vip = '1') AS vip_users, count(*) FILTER (money > 0) AS paying_users
FROM aged
GROUP BY 1, 2, 3
