-- Every log line as a play row. "dropped" tells why it is no candidate, "reason" why a candidate is rejected.
WITH fields AS (
    SELECT load_date, line, string_split(line, chr(9)) AS field FROM play_log
), payloads AS (
    SELECT *, coalesce(try_cast(field[8] AS JSON), try_cast(replace(field[8], '''', '"') AS JSON)) AS payload
    FROM fields
), event_lists AS (
    SELECT *, CASE json_type(payload) WHEN 'OBJECT' THEN [payload] WHEN 'ARRAY' THEN payload -> '$[*]' END AS events
    FROM payloads
), picked AS (
    SELECT *, events[1] AS header, list_filter(events, lambda e: (e ->> 'act') = 'aplay')[1] AS play,
        CASE WHEN regexp_matches(field[1], '^[0-9]{12}') THEN try_strptime(field[1][:12], '%Y%m%d%H%M') END AS moment
    FROM event_lists
), decoded AS (
    SELECT load_date, line, events,
        strftime(moment, '%Y%m%d')::INT AS date, hour(moment)::INT AS hour, minute(moment)::INT AS minute,
        CASE string_split(header ->> 'aver', '-')[2]
            WHEN 'aphone' THEN '9' WHEN 'iphone' THEN '12' WHEN 'ipad' THEN '11' END AS bid,
        '' AS activity_id,
        coalesce(header ->> 'lid', header ->> 'sourceid', '') AS source_id,
        coalesce(header ->> 'did', '') AS did,
        coalesce(header ->> 'uuid', '') AS uuid,
        play ->> 'act' AS act, field[2] AS ip, header ->> 'aver' AS aver,
        coalesce(play ->> 'idx', '') AS raw_idx,
        CASE WHEN regexp_full_match(play ->> 'idx', '[+-]?[0-9]+') THEN try_cast(play ->> 'idx' AS INT) END AS idx,
        CASE
            WHEN len(field) <> 8 THEN 'field_count'
            WHEN events IS NULL OR len(list_filter(events, lambda e: json_type(e) <> 'OBJECT')) > 0 THEN 'bad_payload'
            WHEN play IS NULL THEN 'no_play'
            WHEN string_split(header ->> 'aver', '-')[3] IS NULL THEN 'bad_version'
        END AS dropped
    FROM picked
)
SELECT *,
    CASE
        WHEN date IS NULL OR (raw_idx <> '' AND idx IS NULL) THEN 'bad_value'
        WHEN length(source_id) > 11 OR length(ip) > 30 OR greatest(length(did), length(uuid), length(aver)) > 50
            THEN 'too_long'
    END AS reason
FROM decoded
