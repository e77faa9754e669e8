SELECT load_date, coalesce(dropped, if(reason IS NULL, 'loaded', 'rejected')) AS outcome, count(*) AS line_count
FROM parsed_lines
GROUP BY ALL
