WITH enriched AS (
SELECT *,
       concat_ws(' ', concat_ws('-', year, month, day), time) AS transaction_datetime,
       try_cast(regexp_extract(time, '^ *([+-]?\d+) *(:|$)', 1) AS INT) AS hour,
       if(year BETWEEN 1000 AND 9999 AND isodow(try(make_date(year, month, day))) >= 6, 'Yes', 'No')
           AS is_weekend,
       CASE WHEN amount < 50 THEN 'Small' WHEN amount < 500 THEN 'Medium'
            WHEN amount < 2000 THEN 'Large' ELSE 'Very Large' END AS amount_category
FROM published_rows WHERE concat(*COLUMNS(*)) NOT LIKE '%,%'
), trimmed AS (
    SELECT year, month, day, amount, hour,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (year, month, day, amount, hour)),
                                 '^[\s\v]+|[\s\v]+$', '', 'g'), '')
    FROM enriched
)
SELECT message_key, user_id, card_number, year, month, day, time, amount, use_chip, merchant_name,
       merchant_city, merchant_state, zip_code, mcc, errors, is_fraud, source,
       transaction_datetime, hour, is_weekend, amount_category
FROM trimmed
