WITH RECURSIVE reached(page, depth) USING KEY (page) AS (
    SELECT '', 0
    UNION ALL
    SELECT DISTINCT next_page, depth + 1
    FROM reached
    JOIN page_moves USING (page)
    WHERE next_page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth
FROM (SELECT page FROM page_moves UNION SELECT next_page FROM page_moves)
LEFT JOIN reached USING (page)
