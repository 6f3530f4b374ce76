SELECT if(grouping(merchant_name) = 1, 'city', 'merchant') AS hotspot_kind,
       merchant_name, merchant_city, merchant_state, count(*) AS transaction_count,
       count(*) FILTER (fraud) AS fraud_count, count(*) * p AS expected_fraud,
       (fraud_count - expected_fraud) / sqrt(expected_fraud * (1 - p)) AS z_score
FROM deliveries, (SELECT avg(fraud::INT) AS p FROM deliveries)
WHERE p > 0 AND p < 1
GROUP BY p, merchant_city, merchant_state, ROLLUP (merchant_name)
HAVING transaction_count >= 30 AND z_score > 3
