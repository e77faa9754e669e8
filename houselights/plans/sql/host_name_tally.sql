SELECT id, if(count(*) = 1, min(display_name), NULL) AS name, count(*) > 1 AS ambiguous
FROM (SELECT DISTINCT id, display_name FROM live_directory WHERE kind = 'user')
WHERE id IN (SELECT id FROM dated_views WHERE stream_type = 1)
GROUP BY id
