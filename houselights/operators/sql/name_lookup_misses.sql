SELECT date, stream_type AS type, vid, if(stream_type = 2, liveid, NULL) AS liveid, count(*) AS view_count
FROM dated_views
WHERE stream_type IN (1, 2, 3) AND NOT EXISTS (
    SELECT 1
    FROM live_directory known
    WHERE known.id = dated_views.id AND kind = if(stream_type = 3, 'room', 'user')
        AND (stream_type <> 2 OR known.uid = dated_views.liveid)
)
GROUP BY 1, 2, 3, 4
