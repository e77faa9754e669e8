WITH watched AS (
    SELECT DISTINCT stream_type, date, id, if(stream_type = 2, liveid, NULL) AS uid FROM dated_views WHERE id IS NOT NULL
), named AS (
    SELECT 1 AS stream_type, date
    FROM (SELECT DISTINCT date, id, display_name FROM watched JOIN live_directory USING (id)
          WHERE stream_type = 1 AND kind = 'user')
    UNION ALL SELECT 2, date FROM host_session_names
    UNION ALL SELECT 3, date FROM room_names
), history AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date
    FROM generate_series(DATE '2016-08-01', DATE '2038-01-20', INTERVAL 1 DAY) days(day)
), reached AS (
    SELECT * FROM history WHERE date <= (SELECT date FROM history_ends WHERE kind = 'live views')
), counted AS (
    SELECT ['host_names', 'host_session_names', 'room_names'][due.stream_type] AS job, date,
        (SELECT count(*) FROM watched WHERE (stream_type, date) = (due.stream_type, due.date)) AS ids,
        (SELECT count(*) FROM named WHERE (stream_type, date) = (due.stream_type, due.date)) AS names
    FROM (SELECT date, unnest([1, 2, 3]) AS stream_type FROM reached) due
)
SELECT job, date, CASE WHEN names > 0 THEN 'loaded' WHEN ids > 0 THEN 'no names' ELSE 'no ids' END AS status, ids, names
FROM counted
