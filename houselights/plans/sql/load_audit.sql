WITH counts AS (
    SELECT source, load_date, count(*) AS candidate_rows, count(*) - count(reason) AS loaded_rows,
        (20000000 * loaded_rows + candidate_rows) // (2 * candidate_rows) AS digits
    FROM load_candidates
    GROUP BY source, load_date
)
SELECT * EXCLUDE (digits), 100 * loaded_rows / candidate_rows AS percentage,
    printf('%d.%05d%%', digits // 100000, digits % 100000) AS percentage_text
FROM counts
