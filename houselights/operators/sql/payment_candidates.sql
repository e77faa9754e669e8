WITH timed AS (
    SELECT *, make_timestamp(create_time * 1000000) AS paid_at
    FROM paid_orders
    WHERE create_time >= epoch(DATE '2016-07-17') AND create_time < 2147483648
)
SELECT strftime(paid_at, '%Y%m%d')::INT AS date,
    CASE WHEN platform_id IN ('1030', '1036') THEN '15' WHEN platform_id = '1032' THEN '14' ELSE '1' END AS bid,
    hour(paid_at)::INT AS hour, minute(paid_at)::INT AS minute,
    if(product_id <> 0, product_id::VARCHAR, '') AS product_id,
    coalesce(title, '') AS title, coalesce(pay_account, '') AS uuid,
    (sign(paid_amount) * ((abs(paid_amount::HUGEINT) + 50) // 100))::BIGINT AS money,
    paid_at, paid_amount,
    CASE WHEN length(title) > 100 OR length(pay_account) > 50 THEN 'too_long' END AS reason
FROM timed
