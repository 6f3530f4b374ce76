WITH gaps AS (
    SELECT *, event_second - lag(event_second) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
    FROM on_time WHERE user_id <> ''
)
SELECT user_id, session_start, max(event_time) AS session_end, count(*) AS transaction_count,
       sum(amount) AS total_amount, count(*) FILTER (fraud) AS fraud_count
FROM (SELECT *, max(if(gap <= 1800, NULL, event_time))
                    OVER (PARTITION BY user_id ORDER BY event_time) AS session_start
      FROM gaps)
GROUP BY ALL
