SELECT * EXCLUDE (reason) FROM live_view_candidates WHERE reason IS NULL
