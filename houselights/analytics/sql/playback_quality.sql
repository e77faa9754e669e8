WITH sent AS (
    SELECT DISTINCT line, date, source_id, did, aver, events FROM parsed_lines
    WHERE dropped IS DISTINCT FROM 'field_count' AND dropped IS DISTINCT FROM 'bad_payload' AND date >= 20160717
), acts AS (
    SELECT date, source_id, string_split(aver, '-')[2] AS platform, string_split(aver, '-')[3] AS version,
        nullif(did, '') AS did, unnest(events) ->> 'act' AS act
    FROM sent
)
SELECT date, source_id, platform, version, count(*) FILTER (act = 'aplay') AS starts,
    count(*) FILTER (act = 'buffer') AS stalls, count(*) FILTER (act = 'error') AS errors,
    count(DISTINCT did) AS devices, count(DISTINCT did) FILTER (act IN ('buffer', 'error')) AS troubled_devices,
    troubled_devices / nullif(devices, 0) AS troubled_share
FROM acts
WHERE version IS NOT NULL
GROUP BY date, source_id, platform, version
