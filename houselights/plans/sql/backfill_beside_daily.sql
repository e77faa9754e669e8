SELECT source, load_date,
    CASE WHEN load_date = 20160820 THEN 'daily' WHEN load_date >= 20160801 THEN 'backfill' ELSE 'first' END AS run,
    candidate_rows, loaded_rows, loaded_rows AS stored_rows, candidate_rows - loaded_rows AS rejected_rows
FROM load_audit
WHERE load_date BETWEEN 20160717 AND 20160820
