-- The current profiles that fit the widths of a new-user table.
SELECT * EXCLUDE (response_id, fetched_at, first_fetched_at)
FROM current_profiles
WHERE greatest(0, length(sex), length(is_vip)) <= 10 AND greatest(0, length(mobile)) <= 20
    AND greatest(0, length(birthday), length(province), length(city), length(nickname), length(vip_expiretime)) <= 50
