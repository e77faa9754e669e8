WITH purchases AS (
    SELECT *, if(money > 0, nullif(uuid, ''), NULL) AS buyer,
        min(date) FILTER (money > 0) OVER (PARTITION BY uuid) AS first_date
    FROM payment_events
)
SELECT date, product_id, count(*) AS order_count,
    coalesce(sum(money) FILTER (money > 0), 0)::BIGINT AS gross,
    coalesce(-sum(money) FILTER (money < 0), 0)::BIGINT AS refunds,
    sum(money)::BIGINT AS net,
    count(DISTINCT buyer) AS payers,
    count(DISTINCT buyer) FILTER (date = first_date) AS first_time_payers
FROM purchases
GROUP BY date, product_id
