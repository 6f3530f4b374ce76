WITH departed AS (
    SELECT user_id FROM deliveries WHERE user_id <> ''
    GROUP BY user_id HAVING max(kafka_timestamp) < '2024-02-01'
), keyed AS (
    SELECT amount, fraud,
           coalesce(nullif(user_id, ''), message_key, '') NOT IN (FROM departed) AS stays,
           unnest(['bronze', 'hourly_patterns', 'city_performance', 'merchant_performance',
                   'fraud_patterns', 'user_behavior', 'weekend_analysis']) AS table_name,
           unnest([[delivery_id::VARCHAR], [hour::VARCHAR], [merchant_city, merchant_state],
                   [merchant_name, merchant_city, mcc],
                   [hour::VARCHAR, merchant_city, amount_category, use_chip],
                   [user_id], [is_weekend]]) AS key
    FROM deliveries
), stored AS (
    SELECT table_name, key, count(*) AS before, count(*) FILTER (stays) AS after,
           sum(amount) FILTER (stays) AS total, count(*) FILTER (stays AND fraud) AS frauds
    FROM keyed WHERE fraud OR table_name <> 'fraud_patterns' GROUP BY ALL
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (after > 0) AS rows_after,
       count(*) FILTER (after > 0 AND after < before) AS rows_changed,
       sum(after)::BIGINT AS transaction_count, sum(total) AS total_amount,
       sum(frauds)::BIGINT AS fraud_count
FROM stored GROUP BY table_name
