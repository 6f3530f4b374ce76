SELECT make_timestamp((floor(event_second / 900)::BIGINT - range) * 900000000) AS window_start,
       merchant_name, merchant_city, count(*) AS transaction_count,
       count(*) FILTER (fraud) AS fraud_count, sum(amount) FILTER (fraud) AS fraud_amount
FROM on_time, range(4) WHERE merchant_name <> '' GROUP BY ALL HAVING fraud_count >= 3
