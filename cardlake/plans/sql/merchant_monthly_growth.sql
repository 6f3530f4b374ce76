WITH monthly AS (
    SELECT merchant_name, month_start, sum(money) AS total,
           sum(sum(money)) OVER (PARTITION BY month_start) AS whole
    FROM deliveries WHERE month_start IS NOT NULL AND amount IS NOT NULL AND merchant_name <> ''
    GROUP BY merchant_name, month_start
)
SELECT this.merchant_name, this.month_start, this.total::DOUBLE AS total_amount,
       previous.total::DOUBLE AS previous_amount,
       if(previous.total > 0, (this.total - previous.total)::DOUBLE / previous.total, NULL) AS growth,
       if(this.whole > 0, this.total::DOUBLE / this.whole, NULL) AS month_share
FROM monthly AS this LEFT JOIN monthly AS previous
  ON previous.merchant_name = this.merchant_name
 AND previous.month_start + INTERVAL 1 MONTH = this.month_start
