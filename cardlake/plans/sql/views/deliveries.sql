-- The stored transactions with every derived value that the statements use.
SELECT * REPLACE (make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp),
       date_trunc('month', make_timestamp(epoch_us(kafka_timestamp)))::DATE AS arrival_month,
       CASE WHEN year BETWEEN 1000 AND 9999 THEN try(make_date(year, month, day)) END AS event_date,
       date_trunc('month', event_date)::DATE AS month_start,
       CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN event_date + try_cast(time AS TIME) END AS event_time,
       epoch(event_time)::BIGINT AS event_second,
       round(amount::VARCHAR::DECIMAL(38, 18), 2) AS money,
       coalesce(is_fraud = 'Yes', false) AS fraud,
       coalesce(errors <> 'No', false) AS failed,
       concat_ws(' ', concat_ws('-', year, month, day), time) AS transaction_datetime,
       try_cast(regexp_extract(time, '^ *([+-]?\d+) *(:|$)', 1) AS INT) AS hour,
       if(year BETWEEN 1000 AND 9999 AND isodow(try(make_date(year, month, day))) >= 6, 'Yes', 'No')
           AS is_weekend,
       CASE WHEN amount < 50 THEN 'Small' WHEN amount < 500 THEN 'Medium'
            WHEN amount < 2000 THEN 'Large' ELSE 'Very Large' END AS amount_category
FROM card_transactions
