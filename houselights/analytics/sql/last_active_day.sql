-- The day with which the history of plays, comments and gifts ends.
SELECT date, strptime(date::VARCHAR, '%Y%m%d')::DATE AS day
FROM (SELECT coalesce(max(date), 20160717) AS date FROM history_ends WHERE kind = 'visits')
