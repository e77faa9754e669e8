WITH payers AS (
    SELECT sum(money) AS amount FROM payment_events WHERE uuid <> '' GROUP BY uuid HAVING amount > 0
), banded AS (
    SELECT amount, ceil(100 * row_number() OVER (ORDER BY amount DESC) / count(*) OVER ())::INT AS percent_band
    FROM payers
)
SELECT percent_band, count(*) AS payers, sum(amount)::BIGINT AS money, min(amount)::BIGINT AS min_money,
    sum(sum(amount)) OVER (ORDER BY percent_band) / sum(sum(amount)) OVER () AS cumulative_share
FROM banded
GROUP BY percent_band
