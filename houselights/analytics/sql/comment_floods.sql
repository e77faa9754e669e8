WITH posts AS (
    SELECT uuid, create_time,
        translate(trim(barrage_content, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS phrase
    FROM barrage_audit
    WHERE uuid <> '' AND create_time >= epoch(DATE '2016-07-17') AND create_time < 2147483648
), spans AS (
    SELECT *,
        count(*) OVER (PARTITION BY uuid, phrase ORDER BY create_time RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS size
    FROM posts
    WHERE phrase <> ''
)
SELECT uuid, phrase, max(size) AS peak_count, first(create_time ORDER BY size DESC, create_time) AS peak_start,
    count(*) AS total_count
FROM spans
GROUP BY uuid, phrase
HAVING peak_count >= 5
