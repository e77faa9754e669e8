-- The summary rows of known users, with their date as a DATE.
SELECT *, strptime(date::VARCHAR, '%Y%m%d')::DATE AS day FROM user_daily_summary WHERE uuid <> ''
