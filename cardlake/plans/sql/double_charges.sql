SELECT min(delivery_id) AS delivery_id, card_number, merchant_name, amount, event_time,
       lag(min(delivery_id)) OVER in_order AS previous_delivery_id,
       event_second - lag(event_second) OVER in_order AS gap_seconds
FROM deliveries
WHERE event_time IS NOT NULL AND amount > 0 AND NOT failed
  AND card_number <> '' AND merchant_name <> ''
GROUP BY card_number, merchant_name, amount, event_time, event_second
WINDOW in_order AS (PARTITION BY card_number, merchant_name, amount ORDER BY event_time)
QUALIFY gap_seconds <= 120
