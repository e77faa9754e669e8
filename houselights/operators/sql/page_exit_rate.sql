SELECT *,
    sign(exitpagecount) * sign(pv) * ((20000 * abs(exitpagecount) + abs(pv)) // (2 * abs(nullif(pv, 0)))) / 10000
        AS exitpage_rate
FROM (
    SELECT target, date, coalesce(sum(pv), 0)::BIGINT AS pv, coalesce(sum(exitpagecount), 0)::BIGINT AS exitpagecount
    FROM page_stats
    GROUP BY ALL
)
