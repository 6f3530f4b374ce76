-- One row per transaction, with its number of deliveries and when each label first arrived.
SELECT event_date, amount, count(*) AS delivery_count,
       min(date_trunc('second', kafka_timestamp)) FILTER (is_fraud = 'Yes') AS first_yes,
       min(date_trunc('second', kafka_timestamp)) FILTER (is_fraud = 'No') AS first_no
FROM deliveries
WHERE coalesce(user_id, card_number, time, use_chip, merchant_name, merchant_city, merchant_state,
               zip_code, mcc, errors) IS NOT NULL
   OR coalesce(year, month, day, amount) IS NOT NULL
GROUP BY user_id, card_number, year, month, day, time, amount, use_chip, merchant_name,
         merchant_city, merchant_state, zip_code, mcc, errors, event_date
