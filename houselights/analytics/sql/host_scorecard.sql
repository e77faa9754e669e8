WITH accounts AS (
    SELECT id, any_value(uid) AS host FROM live_directory WHERE kind = 'user' AND uid <> ''
    GROUP BY id HAVING count(DISTINCT uid) = 1
), watched AS (
    SELECT date, coalesce(host, 'stream:' || vid) AS host, count(*) AS view_count,
        list(DISTINCT uuid) FILTER (uuid <> '') AS audience
    FROM live_view_events
    LEFT JOIN accounts ON id = CASE WHEN regexp_full_match(vid, '[0-9]+') THEN vid::BIGINT END
    WHERE type IN (1, 2)
    GROUP BY ALL
), gifted AS (
    SELECT date, to_uuid AS host, sum(total_price) AS price, list(DISTINCT from_uuid) FILTER (from_uuid <> '') AS senders
    FROM gift_events
    WHERE to_uuid <> '' AND date IS NOT NULL
    GROUP BY ALL
)
SELECT date, host, coalesce(view_count, 0) AS view_count, coalesce(len(audience), 0) AS viewers,
    coalesce(price, 0)::BIGINT AS gift_price, coalesce(len(senders), 0) AS gifters,
    len(list_intersect(audience, coalesce(senders, []))) / len(audience) AS conversion
FROM watched
FULL JOIN gifted USING (date, host)
