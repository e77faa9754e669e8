SELECT load_date, date, bid, hour, minute, activity_id, source_id, did, uuid, act, ip, aver, idx
FROM parsed_lines
WHERE dropped IS NULL AND reason IS NULL
