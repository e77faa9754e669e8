SELECT activity_id, date,
    count(*) FILTER (kind = 'play') AS plays,
    count(*) FILTER (kind = 'comment') AS comments,
    count(DISTINCT nullif(uuid, '')) FILTER (kind = 'play') AS viewers,
    count(DISTINCT nullif(uuid, '')) FILTER (kind = 'comment') AS commenters,
    count(DISTINCT nullif(uuid, '')) AS audience
FROM activity_rows
GROUP BY ALL
