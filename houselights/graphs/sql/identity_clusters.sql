WITH RECURSIVE links AS (
    SELECT * FROM (SELECT uuid, did FROM play_events UNION SELECT uuid, did FROM live_view_events)
    WHERE uuid <> '' AND did <> ''
), personal AS (
    SELECT * FROM links QUALIFY count(*) OVER (PARTITION BY uuid) <= 20 AND count(*) OVER (PARTITION BY did) <= 20
), neighbours AS (
    SELECT DISTINCT a.uuid, b.uuid AS neighbour FROM personal a JOIN personal b USING (did)
), reach AS (
    SELECT uuid, uuid AS member FROM links
    UNION
    SELECT reach.uuid, neighbour FROM reach JOIN neighbours ON neighbours.uuid = member
)
SELECT reach.uuid, min(member) AS cluster_id, count(DISTINCT member) AS accounts, count(DISTINCT did) AS devices
FROM reach
LEFT JOIN personal ON personal.uuid = member
GROUP BY reach.uuid
