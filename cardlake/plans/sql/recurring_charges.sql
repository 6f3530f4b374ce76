WITH charges AS (
    SELECT DISTINCT card_number, merchant_name, (money * 100)::BIGINT AS amount_cents, event_date
    FROM deliveries
    WHERE event_date IS NOT NULL AND amount > 0 AND NOT failed
      AND card_number <> '' AND merchant_name <> ''
), gaps AS (
    SELECT *, event_date - lag(event_date) OVER (
        PARTITION BY card_number, merchant_name, amount_cents ORDER BY event_date) AS gap
    FROM charges
), runs AS (
    SELECT *, max(if(gap BETWEEN 28 AND 31, NULL, event_date)) OVER (
        PARTITION BY card_number, merchant_name, amount_cents ORDER BY event_date) AS first_date
    FROM gaps
)
SELECT card_number, merchant_name, amount_cents, first_date, max(event_date) AS last_date,
       count(*) AS charge_count
FROM runs GROUP BY ALL HAVING charge_count >= 3
