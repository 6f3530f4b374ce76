-- The city performance of the stored transactions, with exact distinct counts.
SELECT merchant_city, merchant_state, count(*) AS transaction_count,
       sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (fraud) AS fraud_count,
       round((fraud_count / transaction_count * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS fraud_rate,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT merchant_name) AS unique_merchants,
       'city_performance' AS analysis_type
FROM deliveries GROUP BY merchant_city, merchant_state
