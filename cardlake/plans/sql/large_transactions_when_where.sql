SELECT merchant_city, merchant_state, hour, count(*) FILTER (amount >= 500) AS large_count,
       sum(amount) FILTER (amount >= 500) AS large_amount,
       count(*) FILTER (amount >= 500 AND fraud) AS large_fraud_count,
       large_count / count(*) AS large_share, max(amount) AS max_amount,
       first(delivery_id ORDER BY amount DESC NULLS LAST, delivery_id) AS max_delivery_id
FROM deliveries GROUP BY merchant_city, merchant_state, hour HAVING large_count > 0
