SELECT *,
       100 * sum(fraud_count) OVER recent / sum(transaction_count) OVER recent AS fraud_rate_7d,
       100 * sum(fraud_count) OVER earlier / sum(transaction_count) OVER earlier AS prior_rate_7d
FROM (SELECT merchant_city, merchant_state, event_date, count(*) AS transaction_count,
             count(*) FILTER (fraud) AS fraud_count
      FROM deliveries WHERE event_date IS NOT NULL GROUP BY ALL)
WINDOW recent AS (PARTITION BY merchant_city, merchant_state ORDER BY event_date
                  RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY merchant_city, merchant_state ORDER BY event_date
                   RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
