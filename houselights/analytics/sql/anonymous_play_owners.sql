WITH plays AS (
    SELECT * FROM play_events WHERE did <> '' AND date >= 20160717
), owners AS (
    SELECT did, any_value(uuid) AS uuid FROM plays WHERE uuid <> '' GROUP BY did HAVING count(DISTINCT uuid) = 1
)
SELECT date, owners.uuid, count(*) AS anonymous_plays, count(DISTINCT did) AS devices
FROM plays
JOIN owners USING (did)
WHERE plays.uuid = ''
GROUP BY ALL
