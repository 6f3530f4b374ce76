WITH members AS (
    SELECT *, min(month_start) OVER (PARTITION BY user_id) AS cohort_month
    FROM deliveries WHERE month_start IS NOT NULL AND user_id <> ''
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start) AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
       sum(amount) AS total_spent
FROM members JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
