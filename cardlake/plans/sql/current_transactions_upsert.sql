SELECT delivery_id, kafka_timestamp, user_id, card_number, year, month, day, time, amount, use_chip,
       merchant_name, merchant_city, merchant_state, zip_code, mcc, errors, is_fraud,
       min(kafka_timestamp) OVER copies AS first_seen, count(*) OVER copies AS delivery_count
FROM deliveries
WHERE coalesce(year, month, day, amount) IS NOT NULL
   OR coalesce(user_id, card_number, time, use_chip, merchant_name, merchant_city, merchant_state,
               zip_code, mcc, errors) IS NOT NULL
WINDOW copies AS (PARTITION BY user_id, card_number, year, month, day, time, amount, use_chip,
                               merchant_name, merchant_city, merchant_state, zip_code, mcc, errors)
QUALIFY row_number() OVER (copies ORDER BY kafka_timestamp DESC, delivery_id DESC) = 1
