WITH earlier AS (
    SELECT uuid, arg_max(response_id, (fetched_at, response_id)) AS replaced_response_id
    FROM profile_entries
    WHERE fetched_at < TIMESTAMP '2016-08-01'
    GROUP BY uuid
)
SELECT uuid, if(replaced_response_id IS NULL, 'insert', 'update') AS action, replaced_response_id, response_id,
    nickname, is_vip
FROM current_profiles
LEFT JOIN earlier USING (uuid)
WHERE fetched_at >= TIMESTAMP '2016-08-01'
