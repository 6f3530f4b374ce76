SELECT delivery_id, user_id, event_time,
       count(*) OVER (by_time RANGE 3599 PRECEDING) AS count_1h,
       count(*) OVER (by_time RANGE 86399 PRECEDING) AS count_24h,
       coalesce(sum(money) OVER (by_time RANGE 86399 PRECEDING), 0)::DOUBLE AS amount_24h,
       event_second - max(event_second) OVER (
           by_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_previous
FROM deliveries WHERE event_time IS NOT NULL AND user_id <> ''
WINDOW by_time AS (PARTITION BY user_id ORDER BY event_second)
