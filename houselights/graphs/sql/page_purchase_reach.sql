-- "arrivals" holds the chance of being at the goal for the first time after exactly that many moves.
WITH RECURSIVE chances AS (
    SELECT page, next_page, pv / sum(pv) OVER (PARTITION BY page) AS chance FROM page_moves WHERE page <> '开通会员'
), arrivals AS (
    SELECT '开通会员' AS page, 0 AS moves, 1::DOUBLE AS probability
    UNION ALL
    SELECT chances.page, moves + 1, sum(chance * probability)
    FROM arrivals
    JOIN chances ON next_page = arrivals.page
    WHERE moves < 10
    GROUP BY 1, 2
)
SELECT page, coalesce(sum(probability), 0) AS probability
FROM (SELECT page FROM page_moves UNION SELECT next_page FROM page_moves)
LEFT JOIN arrivals USING (page)
GROUP BY page
