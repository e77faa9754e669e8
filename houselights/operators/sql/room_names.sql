SELECT DISTINCT date, id, display_name AS name
FROM dated_views
JOIN live_directory USING (id)
WHERE stream_type = 3 AND kind = 'room'
