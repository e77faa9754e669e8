WITH timed AS (
    SELECT *, make_timestamp(create_time * 1000000) AS moment
    FROM barrage_audit
    WHERE create_time >= epoch(DATE '2016-07-17') AND create_time < 2147483648
), tagged AS (
    SELECT strftime(moment, '%Y%m%d')::INT AS date,
        CASE device
            WHEN 'pcweb' THEN '2' WHEN 'phone' THEN '13' WHEN 'pcclient' THEN '8' WHEN 'max-app' THEN '14' ELSE ''
        END AS bid,
        hour(moment)::INT AS hour, minute(moment)::INT AS minute,
        coalesce(activity_id, '-1') AS activity_id, coalesce(video_id, '-1') AS channel_id,
        uuid, barrage_content AS barrage, coalesce(ip, '-1') AS ip
    FROM timed
    LEFT JOIN (SELECT DISTINCT * FROM live_channel) listed ON video_id IS NOT DISTINCT FROM listed.channel_id
)
SELECT *,
    CASE
        WHEN uuid IS NULL OR barrage IS NULL THEN 'missing_field'
        WHEN greatest(length(activity_id), length(channel_id), length(uuid)) > 50
            OR length(barrage) > 255 OR length(ip) > 20 THEN 'too_long'
    END AS reason
FROM tagged
