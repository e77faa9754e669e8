WITH messages AS (
    SELECT response_id, fetched_at, try_cast(body AS JSON) -> '$.msg' AS msg FROM profile_response
), entries AS (
    SELECT response_id, fetched_at, unnest(json_keys(msg)) AS entry_key, unnest(msg -> '$.*') AS profile,
        generate_subscripts(json_keys(msg), 1) AS position
    FROM messages
    WHERE json_type(msg) = 'OBJECT'
), last_entries AS (
    SELECT * FROM entries QUALIFY position = max(position) OVER (PARTITION BY response_id, entry_key)
)
SELECT response_id, fetched_at, entry_key,
    if(json_exists(profile, '$.uuid'), profile ->> 'uuid', '') AS uuid,
    if(json_exists(profile, '$.birthday'), profile ->> 'birthday', '') AS birthday,
    if(json_exists(profile, '$.sex'), profile ->> 'sex', '') AS sex,
    if(json_exists(profile, '$.province'), profile ->> 'province', '') AS province,
    if(json_exists(profile, '$.city'), profile ->> 'city', '') AS city,
    if(json_exists(profile, '$.nickname'), profile ->> 'nickname', '') AS nickname,
    if(json_exists(profile, '$.mobile'), profile ->> 'mobile', '') AS mobile,
    if(json_exists(profile, '$.isVip'), profile ->> 'isVip', '') AS is_vip,
    if(json_exists(profile, '$.vipExpiretime'), profile ->> 'vipExpiretime', '') AS vip_expiretime
FROM last_entries
WHERE json_type(profile) = 'OBJECT'
