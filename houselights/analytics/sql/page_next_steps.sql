SELECT page, (row_number() OVER (PARTITION BY page ORDER BY pv DESC, next_page))::INT AS step_rank, next_page, pv,
    pv / sum(pv) OVER (PARTITION BY page) AS share
FROM page_moves
QUALIFY step_rank <= 5
