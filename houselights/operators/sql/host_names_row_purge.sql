-- Replays the rule day by day: append the day's directory rows, then keep the ids that occur once.
WITH RECURSIVE seen AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY date) AS step, date, id FROM dated_views WHERE stream_type = 1
), appended AS (
    SELECT step, id, display_name AS name, date FROM seen JOIN live_directory USING (id) WHERE kind = 'user'
), replay AS (
    -- The row without an id only counts the steps.
    SELECT 0 AS step, NULL::BIGINT AS id, NULL::VARCHAR AS name, NULL::INT AS date
    UNION ALL
    SELECT step, id, min(name), min(date)
    FROM (
        SELECT step + 1 AS step, id, name, date FROM replay WHERE step < (SELECT max(step) FROM seen)
        UNION ALL
        SELECT * FROM appended WHERE step IN (SELECT step + 1 FROM replay)
    )
    GROUP BY step, id
    HAVING count(*) = 1
)
SELECT id, name, date FROM replay WHERE step = (SELECT max(step) FROM seen) AND id IS NOT NULL
