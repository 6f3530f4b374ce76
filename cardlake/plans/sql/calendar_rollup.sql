SELECT period_grain, date_trunc(nullif(period_grain, 'all'), event_date)::DATE AS period_start,
       count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (fraud) AS fraud_count, count(DISTINCT nullif(user_id, '')) AS unique_users
FROM deliveries, (SELECT unnest(['day', 'month', 'quarter', 'year', 'all']) AS period_grain)
WHERE event_date IS NOT NULL GROUP BY ALL
