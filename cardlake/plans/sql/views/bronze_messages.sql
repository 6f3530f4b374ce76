-- Every message, decoded and enriched.
SELECT *,
       concat_ws(' ', concat_ws('-', year, month, day), time) AS transaction_datetime,
       try_cast(regexp_extract(time, '^ *([+-]?\d+) *(:|$)', 1) AS INT) AS hour,
       if(year BETWEEN 1000 AND 9999 AND isodow(try(make_date(year, month, day))) >= 6, 'Yes', 'No')
           AS is_weekend,
       CASE WHEN amount < 50 THEN 'Small' WHEN amount < 500 THEN 'Medium'
            WHEN amount < 2000 THEN 'Large' ELSE 'Very Large' END AS amount_category
FROM decoded_messages
