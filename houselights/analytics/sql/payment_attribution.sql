WITH purchases AS (
    SELECT *, row_number() OVER () AS purchase,
        strptime(date::VARCHAR, '%Y%m%d') + to_minutes(hour * 60 + minute) AS paid_at
    FROM payment_events
    WHERE money > 0
), starts AS (
    SELECT uuid AS viewer, source_id, strptime(date::VARCHAR, '%Y%m%d') + to_minutes(hour * 60 + minute) AS played_at
    FROM play_events
    WHERE uuid <> ''
)
SELECT uuid, paid_at, product_id, money, played_at, source_id
FROM purchases
LEFT JOIN starts ON viewer = uuid AND played_at BETWEEN paid_at - INTERVAL 24 HOUR AND paid_at
QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY played_at DESC, source_id) = 1
