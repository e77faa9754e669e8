WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS users
    FROM (SELECT DISTINCT activity_id, uuid FROM activity_rows WHERE activity_id <> '-1' AND uuid <> '')
)
SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, a.users AS users_a, b.users AS users_b,
    count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a
JOIN members b ON a.uuid = b.uuid AND a.activity_id < b.activity_id
GROUP BY 1, 2, 3, 4
