SELECT failure.delivery_id, failure.card_number, failure.errors, failure.event_time,
       retry.delivery_id AS retry_delivery_id,
       retry.event_second - failure.event_second AS retry_seconds
FROM on_time AS failure
LEFT JOIN (SELECT * FROM on_time
           WHERE errors = 'No' AND card_number <> '' AND merchant_name <> '') AS retry
  ON retry.card_number = failure.card_number AND retry.merchant_name = failure.merchant_name
 AND retry.amount = failure.amount
 AND retry.event_second BETWEEN failure.event_second + 1 AND failure.event_second + 300
WHERE failure.failed
QUALIFY row_number() OVER (
    PARTITION BY failure.delivery_id ORDER BY retry.event_time, retry.delivery_id) = 1
