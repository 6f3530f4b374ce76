SELECT merchant_city, merchant_state, count(*) AS transaction_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount, count(*) FILTER (is_fraud = 'Yes') AS fraud_count,
       round((fraud_count / transaction_count * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS fraud_rate,
       count(*) FILTER (from_file) AS history_count
FROM (SELECT merchant_city, merchant_state, amount, is_fraud, true AS from_file
      FROM source_rows WHERE reject_reason IS NULL
      UNION ALL
      SELECT merchant_city, merchant_state, amount, is_fraud, false FROM decoded_messages)
GROUP BY merchant_city, merchant_state
