SELECT field_name, json_type,
       CASE WHEN field_name NOT IN (
                'user_id', 'card_number', 'year', 'month', 'day', 'time', 'amount', 'use_chip',
                'merchant_name', 'merchant_city', 'merchant_state', 'zip_code', 'mcc', 'errors',
                'is_fraud', 'ingested_at', 'source') THEN 'unknown'
            WHEN fits THEN 'ok' ELSE 'wrong_type' END AS field_status,
       count(*) AS message_count, min(kafka_timestamp) AS first_seen,
       max(kafka_timestamp) AS last_seen
FROM message_fields GROUP BY ALL
