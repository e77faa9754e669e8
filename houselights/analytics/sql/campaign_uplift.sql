WITH joins AS (
    SELECT uuid, strptime(min(date)::VARCHAR, '%Y%m%d')::DATE AS joined_on FROM campaign_daily_summary GROUP BY uuid
), eligible AS (
    SELECT this.week, coalesce(joined_on < this.week + 7, false) AS joined,
        (this.active_days, coalesce(previous.active_days, 0), coalesce(previous.money, 0) > 0) AS kind,
        coalesce(later.active_days, 0) AS active_days, coalesce(later.money, 0) AS money
    FROM user_weeks this
    LEFT JOIN joins ON joins.uuid = this.uuid
    LEFT JOIN user_weeks previous ON previous.uuid = this.uuid AND previous.week = this.week - 7
    LEFT JOIN user_weeks later ON later.uuid = this.uuid AND later.week = this.week + 7
    WHERE coalesce(joined_on >= this.week, true)
        AND this.week BETWEEN DATE '2016-07-24' AND (SELECT day - 13 FROM last_active_day)
), peers AS (
    SELECT week, kind, count(*) AS size, avg(active_days) AS active_days, avg(money) AS money
    FROM eligible
    SEMI JOIN (SELECT week, kind FROM eligible WHERE joined) USING (week, kind)
    WHERE NOT joined
    GROUP BY ALL
)
SELECT strftime(week, '%Y%m%d')::INT AS week_start, count(*) AS joiners, any_value(total)::BIGINT AS peers,
    avg(eligible.active_days) AS joiner_active_days, avg(peer.active_days) AS peer_active_days,
    avg(eligible.money) AS joiner_money, avg(peer.money) AS peer_money
FROM eligible
JOIN (SELECT *, sum(size) OVER (PARTITION BY week) AS total FROM peers) peer USING (week, kind)
WHERE joined
GROUP BY 1
