WITH daily AS (
    SELECT uuid, strftime(fetched_at, '%Y%m%d')::INT AS valid_from, sex, province, city, nickname, is_vip, vip_expiretime
    FROM profile_entries
    WHERE uuid <> ''
    QUALIFY row_number() OVER (PARTITION BY uuid, valid_from ORDER BY fetched_at DESC, response_id DESC, entry_key DESC) = 1
), versions AS (
    SELECT *, [sex, province, city, nickname, is_vip, vip_expiretime] AS tracked
    FROM daily
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY uuid ORDER BY valid_from)
)
SELECT uuid, valid_from, lead(valid_from) OVER (PARTITION BY uuid ORDER BY valid_from) AS valid_until,
    * EXCLUDE (uuid, valid_from, tracked)
FROM versions
