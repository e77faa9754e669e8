WITH daily AS (
    SELECT stat_date AS date, try_strptime(stat_date::VARCHAR, '%Y%m%d')::DATE AS day, vid,
        greatest(sum(vv), 0)::BIGINT AS vv
    FROM video_day
    GROUP BY ALL
), rising AS (
    SELECT today.*, coalesce(yesterday.vv, 0) AS prior_vv, (today.vv - prior_vv) / sqrt(today.vv + prior_vv) AS rise
    FROM daily today
    LEFT JOIN daily yesterday ON yesterday.vid = today.vid AND yesterday.day = today.day - 1
    WHERE today.day > (SELECT min(day) FROM daily) AND today.vv > prior_vv
)
SELECT date, cid, (row_number() OVER (PARTITION BY date, cid ORDER BY rise DESC, vid))::INT AS trend_rank,
    vid, vid_title, vv, prior_vv, rise
FROM rising
JOIN video_catalog USING (vid)
QUALIFY trend_rank <= 5
