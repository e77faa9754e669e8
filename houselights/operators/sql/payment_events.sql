SELECT * EXCLUDE (paid_at, paid_amount, reason) FROM payment_candidates WHERE reason IS NULL
