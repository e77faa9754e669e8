SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INT AS date
FROM generate_series(DATE '2016-07-17', DATE '2016-08-20', INTERVAL 1 DAY) days(day)
