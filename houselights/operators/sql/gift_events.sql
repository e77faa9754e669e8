SELECT * EXCLUDE (reason) FROM gift_candidates WHERE reason IS NULL
