WITH dated AS (
    SELECT *, is_weekend = 'Yes' AS weekend FROM deliveries WHERE event_date IS NOT NULL
), days AS (
    SELECT nullif(count(DISTINCT event_date) FILTER (weekend), 0) AS w,
           nullif(count(DISTINCT event_date) FILTER (NOT weekend), 0) AS d
    FROM dated
)
SELECT mcc, count(*) FILTER (weekend) AS weekend_count,
       count(*) FILTER (NOT weekend) AS weekday_count,
       coalesce(sum(amount) FILTER (weekend), 0) / w AS weekend_daily_amount,
       coalesce(sum(amount) FILTER (NOT weekend), 0) / d AS weekday_daily_amount,
       (weekend_count / w) / nullif(weekday_count / d, 0) AS weekend_lift
FROM dated, days GROUP BY mcc, w, d
