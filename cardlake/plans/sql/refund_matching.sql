SELECT refund.delivery_id, refund.card_number, refund.merchant_name, refund.amount,
       refund.event_time, purchase.delivery_id AS purchase_delivery_id,
       purchase.event_time AS purchase_time
FROM deliveries AS refund
LEFT JOIN (SELECT * FROM deliveries
           WHERE NOT failed AND card_number <> '' AND merchant_name <> '') AS purchase
  ON purchase.card_number = refund.card_number AND purchase.merchant_name = refund.merchant_name
 AND purchase.amount = -refund.amount
 AND purchase.event_second BETWEEN refund.event_second - 60 * 86400 AND refund.event_second - 1
WHERE refund.amount < 0 AND refund.event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY refund.delivery_id ORDER BY purchase.event_time DESC, purchase.delivery_id) = 1
