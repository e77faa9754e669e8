SELECT uuid, response_id, fetched_at, min(fetched_at) OVER (PARTITION BY uuid) AS first_fetched_at,
    nullif(birthday, '1970-01-01') AS birthday, sex, province, city, nickname, mobile, is_vip, vip_expiretime
FROM profile_entries
WHERE uuid <> ''
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY fetched_at DESC, response_id DESC, entry_key DESC) = 1
