WITH grouped AS (
    SELECT CASE 0 WHEN grouping(use_chip) THEN 'fraud_patterns'
                  WHEN grouping(hour) THEN 'hourly_patterns'
                  WHEN grouping(merchant_state) THEN 'city_performance'
                  WHEN grouping(mcc) THEN 'merchant_performance'
                  WHEN grouping(user_id) THEN 'user_behavior'
                  ELSE 'weekend_analysis' END AS analysis_type,
           hour, merchant_city, merchant_state, merchant_name, mcc, amount_category, use_chip,
           user_id, is_weekend, is_fraud, count(*) AS n, sum(amount) AS total_amount,
           avg(amount) AS avg_amount, count(*) FILTER (is_fraud = 'Yes') AS fraud_count,
           count(*) FILTER (errors <> 'No') AS failures
    FROM bronze_messages
    GROUP BY GROUPING SETS (
        (hour), (merchant_city, merchant_state), (merchant_name, merchant_city, mcc),
        (hour, merchant_city, amount_category, use_chip, is_fraud), (user_id), (is_weekend))
)
SELECT analysis_type, hour, merchant_city, merchant_state, merchant_name, mcc, amount_category,
       use_chip, user_id, is_weekend,
       if(analysis_type = 'fraud_patterns', NULL, n) AS transaction_count,
       total_amount, avg_amount, fraud_count,
       round((fraud_count / transaction_count * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS fraud_rate,
       if(analysis_type = 'user_behavior', failures, NULL) AS error_count,
       round((error_count / transaction_count * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS error_rate
FROM grouped WHERE analysis_type <> 'fraud_patterns' OR is_fraud = 'Yes'
