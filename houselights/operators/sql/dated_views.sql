-- The live app's view records with their day and the id that their vid spells, if it spells one.
SELECT *, view_year * 10000 + view_month * 100 + view_day AS date,
    CASE WHEN regexp_full_match(vid, '[0-9]{1,18}') THEN vid::BIGINT END AS id
FROM live_hour_fact
