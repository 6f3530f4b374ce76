WITH main_codes AS (
    SELECT merchant_name, merchant_city, month_start, mcc, count(*) AS own_rows,
           sum(count(*)) OVER same_month AS all_rows
    FROM deliveries WHERE month_start IS NOT NULL AND merchant_name <> '' AND mcc <> ''
    GROUP BY merchant_name, merchant_city, month_start, mcc
    WINDOW same_month AS (PARTITION BY merchant_name, merchant_city, month_start)
    QUALIFY row_number() OVER (same_month ORDER BY count(*) DESC, mcc) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_name, merchant_city ORDER BY month_start)
            - row_number() OVER (PARTITION BY merchant_name, merchant_city, mcc ORDER BY month_start)
              AS run
    FROM main_codes
)
SELECT merchant_name, merchant_city, min(month_start) AS valid_from,
       lead(valid_from) OVER (PARTITION BY merchant_name, merchant_city ORDER BY valid_from) AS valid_to,
       mcc, sum(all_rows)::BIGINT AS transaction_count,
       sum(all_rows - own_rows)::BIGINT AS other_code_count
FROM runs GROUP BY merchant_name, merchant_city, mcc, run
