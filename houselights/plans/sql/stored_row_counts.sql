-- The rows of a warehouse that has loaded the days from 20160717 to 20160820.
WITH plays AS (
    SELECT * FROM play_events WHERE load_date BETWEEN 20160717 AND 20160820
), gifts AS (
    SELECT * FROM gift_events WHERE load_date BETWEEN 20160717 AND 20160820
), actions AS (
    SELECT date, uuid, source_id IN (SELECT channel_id FROM live_channel WHERE activity_id = '1000064') AS in_campaign
    FROM plays
    WHERE uuid <> ''
    UNION SELECT date, uuid, activity_id = '1000064' FROM comment_events
    UNION SELECT date, from_uuid, to_uuid IN (SELECT uid FROM live_directory WHERE kind = 'actor') FROM gifts
), active AS (
    SELECT date, uuid, bool_or(in_campaign) AS in_campaign, uuid IN (SELECT uuid FROM storable_profiles) AS profiled
    FROM actions
    WHERE date >= 20160717
    GROUP BY date, uuid
), hosts AS (
    SELECT id FROM dated_views WHERE stream_type = 1 AND date BETWEEN 20160717 AND 20160820
), stored AS (
    SELECT 'play_log_load' AS job, load_date AS day FROM plays
    UNION ALL SELECT 'comment_load', date FROM comment_events
    UNION ALL SELECT 'gift_load', load_date FROM gifts
    UNION ALL SELECT 'payment_load', date FROM payment_events
    UNION ALL SELECT 'live_view_load', date FROM live_view_events
    UNION ALL SELECT 'user_daily_summary', date FROM active
    UNION ALL SELECT 'campaign_daily_summary', date FROM active WHERE in_campaign
    UNION ALL SELECT 'new_user_profiles', min(date) FROM active WHERE profiled GROUP BY uuid
    UNION ALL SELECT 'campaign_new_user_profiles', min(date) FROM active WHERE profiled AND in_campaign GROUP BY uuid
    UNION ALL SELECT 'host_names', NULL FROM host_names SEMI JOIN hosts USING (id)
    UNION ALL SELECT 'host_session_names', date FROM host_session_names
    UNION ALL SELECT 'room_names', date FROM room_names
)
SELECT job, day, count(*) AS row_count FROM stored WHERE day IS NULL OR day BETWEEN 20160717 AND 20160820 GROUP BY ALL
