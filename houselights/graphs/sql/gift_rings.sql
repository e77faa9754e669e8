WITH RECURSIVE links AS (
    SELECT from_uuid, to_uuid, total_price
    FROM gift_events
    WHERE from_uuid <> to_uuid AND from_uuid <> '' AND to_uuid <> ''
), reach AS (
    SELECT from_uuid AS uuid, to_uuid AS member FROM links
    UNION
    SELECT uuid, to_uuid FROM reach JOIN links ON from_uuid = member
), mutual AS (
    SELECT uuid, member FROM reach INTERSECT SELECT member, uuid FROM reach
)
SELECT uuid, min(member) AS ring_id, count(*) AS ring_size,
    sum((SELECT sum(total_price) FROM links WHERE from_uuid = uuid AND to_uuid = member))::BIGINT AS sent_inside,
    sum((SELECT sum(total_price) FROM links WHERE from_uuid = member AND to_uuid = uuid))::BIGINT AS received_inside
FROM mutual
GROUP BY uuid
