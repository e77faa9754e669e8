SELECT id, min(display_name) AS name
FROM (SELECT DISTINCT id, display_name FROM live_directory WHERE kind = 'user')
WHERE id IN (SELECT id FROM dated_views WHERE stream_type = 1)
GROUP BY id
HAVING count(*) = 1
