WITH minutes AS (
    SELECT source_id, moment, count(*) AS viewers
    FROM (SELECT source_id, unnest(range(began, ended, INTERVAL 1 MINUTE)) AS moment FROM watch_spans)
    GROUP BY ALL
)
SELECT source_id, strftime(moment, '%Y%m%d')::INT AS date, max(viewers) AS peak_viewers,
    hour(first(moment ORDER BY viewers DESC, moment))::INT AS peak_hour,
    minute(first(moment ORDER BY viewers DESC, moment))::INT AS peak_minute,
    sum(viewers)::BIGINT AS watch_minutes
FROM minutes
GROUP BY 1, 2
