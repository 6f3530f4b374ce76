SELECT arrival_month AS batch_month, user_id,
       (sum(count(*)) OVER so_far)::BIGINT AS transaction_count,
       sum(sum(amount)) OVER so_far AS total_spent,
       (sum(count(*) FILTER (fraud)) OVER so_far)::BIGINT AS fraud_count,
       lead(arrival_month) OVER so_far IS NULL AS is_current
FROM deliveries GROUP BY arrival_month, user_id
WINDOW so_far AS (PARTITION BY user_id ORDER BY arrival_month)
