SELECT merchant_name, merchant_city, mcc, count(*) AS transaction_count,
       coalesce(sum(money), 0)::DOUBLE AS total_amount,
       rank() OVER (ORDER BY count(*) DESC) AS count_rank,
       rank() OVER (ORDER BY coalesce(sum(money), 0) DESC) AS value_rank
FROM deliveries WHERE merchant_name <> ''
GROUP BY merchant_name, merchant_city, mcc
QUALIFY count_rank <= 20 OR value_rank <= 20
