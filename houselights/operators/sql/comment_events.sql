SELECT * EXCLUDE (reason) FROM comment_candidates WHERE reason IS NULL
