WITH counted AS (
    SELECT unnest([0, dayofweek(event_time) + 1]) AS day_of_week, hour(event_time) AS hour, 1 AS n
    FROM deliveries WHERE event_time IS NOT NULL
)
SELECT day_of_week, hour, count(n) AS transaction_count,
       count(n) / nullif(sum(count(n)) OVER (PARTITION BY day_of_week), 0) AS day_share,
       rank() OVER (PARTITION BY day_of_week ORDER BY count(n) DESC) AS busy_rank
FROM (SELECT range // 24 AS day_of_week, range % 24 AS hour FROM range(192))
LEFT JOIN counted USING (day_of_week, hour)
GROUP BY day_of_week, hour
