SELECT event_date, count(*) AS transaction_count, sum(amount) AS total_amount,
       sum(delivery_count - 1)::BIGINT AS excess_count,
       sum((delivery_count - 1) * amount) AS excess_amount, max(delivery_count) AS most_deliveries
FROM distinct_transactions GROUP BY event_date
