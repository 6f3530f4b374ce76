WITH known AS (
    SELECT close_month, month_start AS event_month, merchant_name, merchant_city, mcc, amount, fraud,
           min(arrival_month) OVER copies = close_month AS is_new
    FROM deliveries
    JOIN (SELECT DISTINCT arrival_month AS close_month FROM deliveries) ON arrival_month <= close_month
    WHERE event_date IS NOT NULL
    WINDOW copies AS (PARTITION BY close_month, user_id, card_number, year, month, day, time, amount,
                      use_chip, merchant_name, merchant_city, merchant_state, zip_code, mcc, errors)
    QUALIFY row_number() OVER (copies ORDER BY kafka_timestamp DESC, delivery_id DESC) = 1
), closes AS (
    SELECT close_month, event_month, merchant_name, merchant_city, mcc, count(*) AS n,
           count(*) FILTER (fraud) AS frauds, coalesce(sum(amount) FILTER (is_new), 0) AS new_amount
    FROM known GROUP BY ALL
)
SELECT close_month, event_month, merchant_name, merchant_city, mcc,
       if(event_month < close_month, 'adjustment', 'regular') AS entry_kind,
       n - lag(n, 1, 0) OVER earlier AS count_change, new_amount AS amount_change,
       frauds - lag(frauds, 1, 0) OVER earlier AS fraud_change
FROM closes
WINDOW earlier AS (PARTITION BY event_month, merchant_name, merchant_city, mcc ORDER BY close_month)
QUALIFY count_change <> 0 OR fraud_change <> 0
