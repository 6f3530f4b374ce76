-- The fraud patterns of the stored transactions, with exact distinct counts.
SELECT hour, merchant_city, amount_category, use_chip, count(*) AS fraud_count,
       sum(amount) AS fraud_amount, avg(amount) AS avg_fraud_amount,
       count(DISTINCT user_id) AS unique_fraud_users,
       'fraud_patterns' AS analysis_type
FROM deliveries WHERE fraud GROUP BY hour, merchant_city, amount_category, use_chip
