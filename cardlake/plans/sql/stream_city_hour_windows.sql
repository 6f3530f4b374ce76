SELECT date_trunc('hour', event_time) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, merchant_city, merchant_state,
       count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (fraud) AS fraud_count
FROM on_time GROUP BY ALL
