WITH typed AS (
    SELECT c, [if(regexp_full_match(n, ' *[+-]?\d+ *'), try_cast(n AS INT), NULL) FOR n IN c[5:7]] AS ymd,
           if(regexp_full_match(c[9], '[ 0-9eE.+-]+'), try_cast(c[9] AS DOUBLE), NULL) AS amount
    FROM committed_lines WHERE is_data AND is_whole
)
SELECT if(ymd[1] BETWEEN 1000 AND 9999, try(make_date(ymd[1], ymd[2], ymd[3])), NULL) AS event_date,
       count(*) AS transaction_count, sum(amount) FILTER (isfinite(amount)) AS total_amount,
       count(*) FILTER (c[17] = 'Yes') AS fraud_count,
       count(*) FILTER (c[23] = 'Small') AS small_count,
       count(*) FILTER (c[23] = 'Medium') AS medium_count,
       count(*) FILTER (c[23] = 'Large') AS large_count,
       count(*) FILTER (c[23] = 'Very Large') AS very_large_count,
       count(DISTINCT c[3]) AS unique_users
FROM typed GROUP BY event_date
