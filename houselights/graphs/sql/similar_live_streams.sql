WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stream) AS size
    FROM (
        SELECT DISTINCT type || ':' || vid AS stream, uuid
        FROM live_view_events
        WHERE type IN (1, 2, 3) AND uuid <> '' AND vid <> ''
    )
    QUALIFY size >= 10
)
SELECT a.stream AS stream_a, b.stream AS stream_b, count(*) AS shared_viewers,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a
JOIN members b ON a.uuid = b.uuid AND a.stream < b.stream
GROUP BY a.stream, b.stream, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
