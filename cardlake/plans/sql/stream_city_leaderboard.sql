SELECT merchant_city, merchant_state,
       row_number() OVER (PARTITION BY merchant_city, merchant_state
                          ORDER BY sum(money) DESC, merchant_name) AS place,
       merchant_name, count(*) AS transaction_count, sum(money)::DOUBLE AS total_amount
FROM deliveries WHERE amount IS NOT NULL AND merchant_name <> '' AND merchant_city <> ''
GROUP BY merchant_city, merchant_state, merchant_name
QUALIFY place <= 3
