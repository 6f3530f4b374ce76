SELECT arrival_date, len(delays) AS row_count,
       len([d FOR d IN delays IF d < 0]) AS early_count,
       len([d FOR d IN delays IF d > 86400]) AS late_count,
       delays[(50 * row_count + 99) // 100] AS p50_delay,
       delays[(95 * row_count + 99) // 100] AS p95_delay,
       delays[(99 * row_count + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM (SELECT kafka_timestamp::DATE AS arrival_date,
             list_sort(list(epoch(date_trunc('second', kafka_timestamp))::BIGINT - event_second)) AS delays
      FROM deliveries WHERE event_time IS NOT NULL GROUP BY ALL)
