SELECT date, uuid, sum(money)::BIGINT AS money FROM payment_events GROUP BY ALL
