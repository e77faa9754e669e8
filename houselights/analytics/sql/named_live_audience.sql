WITH views AS (
    SELECT *, vid::BIGINT AS id FROM live_view_events WHERE type IN (1, 2, 3) AND regexp_full_match(vid, '[0-9]+')
), audiences AS (
    SELECT date, type, id, count(*) AS view_count, count(DISTINCT nullif(uuid, '')) AS viewers FROM views GROUP BY ALL
), peaks AS (
    SELECT date, type, id, hour AS peak_hour
    FROM views
    WHERE hour IS NOT NULL
    GROUP BY date, type, id, hour
    QUALIFY row_number() OVER (PARTITION BY date, type, id ORDER BY count(*) DESC, hour) = 1
)
SELECT date, type, id,
    CASE type
        WHEN 1 THEN (SELECT min(name) FROM host_names WHERE id = audiences.id)
        WHEN 2 THEN (SELECT min(name) FROM host_session_names WHERE id = audiences.id AND date = audiences.date)
        ELSE (SELECT min(name) FROM room_names WHERE id = audiences.id AND date = audiences.date)
    END AS name,
    view_count, viewers, peak_hour
FROM audiences
LEFT JOIN peaks USING (date, type, id)
