WITH pairs AS (
    SELECT source_id, next_source_id, count(*) AS switches FROM watch_spans WHERE next_source_id <> source_id GROUP BY ALL
)
SELECT source_id, (row_number() OVER (PARTITION BY source_id ORDER BY switches DESC, next_source_id))::INT AS switch_rank,
    next_source_id, switches, switches / sum(switches) OVER (PARTITION BY source_id) AS share
FROM pairs
QUALIFY switch_rank <= 5
