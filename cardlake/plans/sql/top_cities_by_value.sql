SELECT merchant_city, merchant_state, count(*) AS transaction_count,
       sum(money)::DOUBLE AS total_amount, rank() OVER (ORDER BY sum(money) DESC) AS value_rank,
       sum(money)::DOUBLE / nullif(sum(sum(money)) OVER (), 0) AS value_share
FROM deliveries WHERE merchant_city <> '' AND amount IS NOT NULL
GROUP BY merchant_city, merchant_state
QUALIFY value_rank <= 10
