WITH purchases AS (
    SELECT * FROM deliveries WHERE amount > 0 AND user_id <> ''
), fences AS (
    SELECT user_id, list(money ORDER BY money)[ceil(count(*) / 4)::BIGINT] AS q1,
           list(money ORDER BY money)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM purchases GROUP BY user_id HAVING count(*) >= 20
)
SELECT delivery_id, user_id, money::DOUBLE AS amount, q1::DOUBLE AS q1, q3::DOUBLE AS q3,
       (q3 + 3 * (q3 - q1))::DOUBLE AS upper_fence, is_fraud
FROM purchases JOIN fences USING (user_id) WHERE money > q3 + 3 * (q3 - q1)
