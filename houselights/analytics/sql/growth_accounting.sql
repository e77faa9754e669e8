WITH weeks AS (
    SELECT uuid, week, min(week) OVER (PARTITION BY uuid) AS first_week FROM user_weeks
)
SELECT strftime(coalesce(this.week, previous.week + 7), '%Y%m%d')::INT AS week_start,
    count(*) FILTER (this.week = this.first_week) AS new_users,
    count(*) FILTER (this.uuid = previous.uuid) AS retained_users,
    count(*) FILTER (this.week > this.first_week AND previous.uuid IS NULL) AS returned_users,
    count(*) FILTER (this.uuid IS NULL) AS lapsed_users
FROM weeks this
FULL JOIN weeks previous ON previous.uuid = this.uuid AND previous.week + 7 = this.week
WHERE week_start <= (SELECT date FROM last_active_day)
GROUP BY 1
