WITH minutes AS (
    SELECT activity_id, channel_id, date, hour, minute,
        count(*) AS comments, count(DISTINCT nullif(uuid, '')) AS commenters
    FROM comment_events
    GROUP BY ALL
)
SELECT activity_id, channel_id, date, hour, minute, comments,
    coalesce(sum(comments) OVER (
        PARTITION BY activity_id, channel_id
        ORDER BY strptime(date::VARCHAR, '%Y%m%d') + to_minutes(hour * 60 + minute)
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0)::BIGINT AS prior_comments,
    commenters
FROM minutes
QUALIFY comments >= 5 AND 10 * comments >= prior_comments
