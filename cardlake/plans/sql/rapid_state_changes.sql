SELECT delivery_id, card_number, event_time, upper(merchant_state) AS to_state,
       lag(delivery_id) OVER in_order AS previous_delivery_id,
       lag(upper(merchant_state)) OVER in_order AS from_state,
       event_second - lag(event_second) OVER in_order AS gap_seconds
FROM deliveries
WHERE event_time IS NOT NULL AND use_chip IN ('Chip Transaction', 'Swipe Transaction')
  AND card_number <> '' AND merchant_state <> ''
WINDOW in_order AS (PARTITION BY card_number ORDER BY event_time, delivery_id)
QUALIFY to_state <> from_state AND gap_seconds <= 3600
