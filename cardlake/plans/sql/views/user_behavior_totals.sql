-- The user behavior of the stored transactions, with exact distinct counts.
SELECT user_id, count(*) AS transaction_count,
       sum(amount) AS total_spent, avg(amount) AS avg_transaction,
       count(DISTINCT merchant_city) AS cities_visited,
       count(DISTINCT merchant_name) AS merchants_used,
       count(*) FILTER (fraud) AS fraud_count, count(*) FILTER (failed) AS error_count,
       round((fraud_count / transaction_count * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS fraud_rate,
       round((error_count / transaction_count * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS error_rate,
       'user_behavior' AS analysis_type
FROM deliveries GROUP BY user_id
