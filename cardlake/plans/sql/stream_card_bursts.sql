SELECT card_number, event_time, count(*) OVER span AS use_count,
       min(event_time) OVER span AS burst_start
FROM (SELECT DISTINCT card_number, event_time, event_second FROM on_time WHERE card_number <> '')
WINDOW span AS (PARTITION BY card_number ORDER BY event_second RANGE 600 PRECEDING)
QUALIFY use_count >= 3
