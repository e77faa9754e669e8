WITH daily AS (
    SELECT season_days.date, uid AS to_uuid,
        coalesce(sum(popularity_inc), 0)::BIGINT AS popularity, coalesce(sum(total_price), 0)::BIGINT AS gift_price
    FROM (SELECT DISTINCT uid FROM live_directory WHERE kind = 'actor' AND uid <> '')
    JOIN season_days ON true
    LEFT JOIN gift_events ON to_uuid = uid AND gift_events.date = season_days.date
    GROUP BY 1, 2
), running AS (
    SELECT *, (sum(popularity) OVER (PARTITION BY to_uuid ORDER BY date))::BIGINT AS total_popularity FROM daily
)
SELECT *, (rank() OVER (PARTITION BY date ORDER BY total_popularity DESC))::INT AS standing FROM running
