WITH known AS (
    SELECT *, list_position(['aplay', 'frame', 'buffer', 'resume', 'heartbeat', 'error', 'stop'], act) AS tie
    FROM player_event
    WHERE play_id IS NOT NULL AND tie > 0
        AND event_ms >= epoch_ms(TIMESTAMP '2016-07-17') AND event_ms < epoch_ms(TIMESTAMP '2038-01-01')
), numbered AS (
    SELECT *, row_number() OVER in_order AS n, event_ms - lag(event_ms) OVER in_order AS silence
    FROM known
    WINDOW in_order AS (PARTITION BY play_id ORDER BY event_ms, tie, coalesce(did, ''), coalesce(source_id, ''))
), starts AS (
    SELECT play_id, n AS start_n, event_ms AS start_ms, coalesce(did, '') AS did, coalesce(source_id, '') AS source_id
    FROM numbered
    WHERE act = 'aplay'
    QUALIFY n = min(n) OVER (PARTITION BY play_id)
), limits AS (
    SELECT play_id, start_n,
        least(max(n), min(n) FILTER (act IN ('error', 'stop')), min(n - 1) FILTER (n > start_n AND silence > 1800000))
            AS end_n
    FROM numbered JOIN starts USING (play_id)
    WHERE n >= start_n
    GROUP BY ALL
), reached AS (
    SELECT play_id, n, event_ms, act FROM numbered JOIN limits USING (play_id) WHERE n BETWEEN start_n AND end_n
), ends AS (
    SELECT play_id, max(event_ms) AS end_ms, arg_max(act, n) AS last_act,
        min(n) FILTER (act = 'frame') AS frame_n, min(event_ms) FILTER (act = 'frame') AS frame_ms
    FROM reached
    GROUP BY play_id
), switches AS (
    SELECT play_id, act = 'buffer' AND lag(act) OVER in_order IS DISTINCT FROM 'buffer' AS opens,
        if(act = 'buffer', coalesce(lead(event_ms) OVER in_order, end_ms) - event_ms, 0) AS waited
    FROM reached JOIN ends USING (play_id)
    WHERE n > frame_n AND act IN ('buffer', 'resume', 'heartbeat')
    WINDOW in_order AS (PARTITION BY play_id ORDER BY n)
)
SELECT play_id, did, source_id, epoch_ms(start_ms) AS started_at, epoch_ms(end_ms) AS ended_at,
    if(last_act IN ('error', 'stop'), last_act, 'silent') AS outcome, frame_ms - start_ms AS first_frame_ms,
    count(*) FILTER (opens) AS stalls, coalesce(sum(waited), 0)::BIGINT AS stall_ms
FROM starts JOIN ends USING (play_id) LEFT JOIN switches USING (play_id)
GROUP BY ALL
