SELECT grouping(merchant_state, mcc, use_chip, amount_category) AS rolled_up,
       merchant_state, mcc, use_chip, amount_category, count(*) AS transaction_count,
       sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (fraud) AS fraud_count,
       round((fraud_count / transaction_count * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS fraud_rate
FROM deliveries GROUP BY CUBE (merchant_state, mcc, use_chip, amount_category) HAVING count(*) > 0
