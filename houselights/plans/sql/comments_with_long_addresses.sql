-- The comment table as it would be if addresses could have 45 characters.
SELECT * EXCLUDE (reason)
FROM comment_candidates
WHERE length(activity_id) <= 50 AND length(channel_id) <= 50 AND length(uuid) <= 50
    AND length(barrage) <= 255 AND length(ip) <= 45
