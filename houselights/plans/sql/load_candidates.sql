SELECT 'plays' AS source, load_date, reason, uuid FROM parsed_lines WHERE dropped IS NULL
UNION ALL SELECT 'comments', date, reason, uuid FROM comment_candidates
UNION ALL SELECT 'gifts', load_date, reason, from_uuid FROM gift_candidates
UNION ALL SELECT 'payments', date, reason, uuid FROM payment_candidates
UNION ALL SELECT 'live_views', date, reason, uuid FROM live_view_candidates
