WITH months AS (
    SELECT user_id, card_number, month_start,
           count(*) FILTER (NOT failed AND amount > 0) AS charge_count,
           count(*) FILTER (failed) AS failed_count,
           coalesce(sum(money) FILTER (NOT failed AND amount > 0), 0) AS charges,
           coalesce(-sum(money) FILTER (NOT failed AND amount < 0), 0) AS refunds
    FROM (SELECT DISTINCT ON (user_id, card_number, year, month, day, time, amount, use_chip,
                              merchant_name, merchant_city, merchant_state, zip_code, mcc, errors) *
          FROM deliveries)
    WHERE month_start IS NOT NULL AND amount IS NOT NULL AND user_id <> '' AND card_number <> ''
    GROUP BY ALL
)
SELECT * REPLACE (charges::DOUBLE AS charges, refunds::DOUBLE AS refunds),
       (sum(charges - refunds) OVER (PARTITION BY user_id, card_number ORDER BY month_start))::DOUBLE
           AS running_total
FROM months
