SELECT date, users.id, users.uid, min(display_name) AS name
FROM dated_views
JOIN live_directory users ON users.id = dated_views.id AND users.uid = liveid
WHERE stream_type = 2 AND kind = 'user'
GROUP BY ALL
