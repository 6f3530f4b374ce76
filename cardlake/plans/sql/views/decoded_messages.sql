-- Every message with its 17 record fields.
WITH records AS (
    SELECT kafka_partition, kafka_offset,
           map(list(field_name), list(field_text)) AS texts,
           map(list(field_name), list(if(fits, field_text, NULL))) AS typed
    FROM message_fields GROUP BY ALL
)
SELECT kafka_partition, kafka_offset, decode(message_key) AS message_key, kafka_timestamp,
       texts['user_id'] AS user_id, texts['card_number'] AS card_number,
       try_cast(typed['year'] AS INT) AS year, try_cast(typed['month'] AS INT) AS month,
       try_cast(typed['day'] AS INT) AS day, texts['time'] AS time,
       typed['amount']::DOUBLE AS amount, texts['use_chip'] AS use_chip,
       texts['merchant_name'] AS merchant_name, texts['merchant_city'] AS merchant_city,
       texts['merchant_state'] AS merchant_state, texts['zip_code'] AS zip_code,
       texts['mcc'] AS mcc, texts['errors'] AS errors, texts['is_fraud'] AS is_fraud,
       texts['ingested_at'] AS ingested_at, texts['source'] AS source
FROM message_objects LEFT JOIN records USING (kafka_partition, kafka_offset)
