WITH users AS (
    SELECT user_id, count(*) AS transaction_count, count(*) FILTER (fraud) AS fraud_count,
           count(*) FILTER (failed) AS error_count
    FROM deliveries WHERE user_id <> '' GROUP BY ALL
)
SELECT users.*,
       fraud_count / transaction_count / nullif(f / n, 0) AS fraud_lift,
       error_count / transaction_count / nullif(e / n, 0) AS error_lift,
       CASE WHEN fraud_count * n <= f * transaction_count THEN 'errors'
            WHEN error_count * n <= e * transaction_count THEN 'fraud' ELSE 'both' END AS above_on
FROM users,
     (SELECT sum(transaction_count) AS n, sum(fraud_count) AS f, sum(error_count) AS e FROM users)
WHERE fraud_count * n > f * transaction_count OR error_count * n > e * transaction_count
