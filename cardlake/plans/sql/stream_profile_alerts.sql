WITH profiles AS (
    SELECT user_id, max(amount) AS history_max, list(DISTINCT merchant_city) AS cities
    FROM deliveries WHERE kafka_timestamp < TIMESTAMP '2024-04-01' AND user_id <> '' GROUP BY ALL
)
SELECT delivery_id, user_id, amount, merchant_city, history_max,
       coalesce(amount > history_max, false) AS above_max,
       coalesce(merchant_city <> '' AND NOT list_contains(cities, merchant_city), false) AS new_city
FROM deliveries JOIN profiles USING (user_id)
WHERE kafka_timestamp >= TIMESTAMP '2024-04-01' AND (above_max OR new_city)
