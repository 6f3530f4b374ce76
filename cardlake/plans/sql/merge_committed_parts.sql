SELECT file_name, line_no, c[1] AS message_key, c[2] AS kafka_timestamp, c[3] AS user_id,
       c[4] AS card_number, c[5] AS year, c[6] AS month, c[7] AS day, c[8] AS time, c[9] AS amount,
       c[10] AS use_chip, c[11] AS merchant_name, c[12] AS merchant_city, c[13] AS merchant_state,
       c[14] AS zip_code, c[15] AS mcc, c[16] AS errors, c[17] AS is_fraud, c[18] AS ingested_at,
       c[19] AS source, c[20] AS transaction_datetime, c[21] AS hour, c[22] AS is_weekend,
       c[23] AS amount_category, c[24] AS processing_time
FROM committed_lines WHERE is_data AND is_whole
