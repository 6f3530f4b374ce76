WITH trimmed AS (
    SELECT date_trunc('millisecond', kafka_timestamp) AS kafka_timestamp,
           year, month, day, amount, hour,
           nullif(regexp_replace(
               COLUMNS(* EXCLUDE (kafka_partition, kafka_offset, kafka_timestamp,
                                  year, month, day, amount, hour)),
               '^[\s\v]+|[\s\v]+$', '', 'g'), '')
    FROM bronze_messages
)
SELECT message_key, kafka_timestamp, user_id, card_number, year, month, day, time, amount, use_chip,
       merchant_name, merchant_city, merchant_state, zip_code, mcc, errors, is_fraud, ingested_at,
       source, transaction_datetime, hour, is_weekend, amount_category
FROM trimmed
