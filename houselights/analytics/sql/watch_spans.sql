-- Each viewer's stays on a channel, which last until their next play or half an hour.
WITH shared AS (
    SELECT did FROM play_events WHERE uuid <> '' AND date >= 20160717 GROUP BY did HAVING count(DISTINCT uuid) > 1
), starts AS (
    SELECT DISTINCT did, if(did IN (SELECT did FROM shared), [uuid, if(uuid = '', ip, '')], []) AS person,
        strptime(date::VARCHAR, '%Y%m%d') + to_minutes(hour * 60 + minute) AS began, source_id
    FROM play_events
    WHERE did <> '' AND date >= 20160717
), followed AS (
    SELECT *, lead(began) OVER in_order AS next_began, lead(source_id) OVER in_order AS next_channel
    FROM starts
    WINDOW in_order AS (PARTITION BY did, person ORDER BY began, source_id)
)
SELECT source_id, began, least(next_began, began + INTERVAL 30 MINUTE) AS ended,
    if(next_began = ended, next_channel, NULL) AS next_source_id
FROM followed
