SELECT DISTINCT * FROM (
    SELECT * EXCLUDE (kafka_partition, kafka_offset, message_key, kafka_timestamp)
    FROM decoded_messages
)
WHERE coalesce(year, month, day, amount) IS NOT NULL
   OR coalesce(user_id, card_number, time, use_chip, merchant_name, merchant_city, merchant_state,
               zip_code, mcc, errors, is_fraud, ingested_at, source) IS NOT NULL
