SELECT date, view_hour AS hour, 14 AS bid,
    coalesce(uid, '') AS uuid, coalesce(vid, '') AS vid, coalesce(liveid, '') AS liveid, coalesce(did, '') AS did,
    stream_type AS type,
    CASE WHEN length(vid) > 11 OR greatest(length(uid), length(liveid), length(did)) > 50 THEN 'too_long' END AS reason
FROM dated_views
WHERE date >= 20160801
