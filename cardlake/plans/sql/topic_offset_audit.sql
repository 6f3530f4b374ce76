WITH ordered AS (
    SELECT *, kafka_offset - lag(kafka_offset) OVER in_order - 1 AS missing,
           kafka_timestamp < max(kafka_timestamp) OVER in_order AS out_of_order,
           count(message_key) OVER (PARTITION BY kafka_partition, message_key) AS key_count
    FROM txn_messages WINDOW in_order AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
)
SELECT kafka_partition, count(*) AS message_count, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, count(*) FILTER (missing > 0) AS gap_count,
       coalesce(max(missing), 0) AS largest_gap,
       count(*) FILTER (out_of_order) AS out_of_order_count,
       decode(first(message_key ORDER BY key_count DESC, message_key)) AS top_key,
       max(key_count) AS top_key_count
FROM ordered GROUP BY kafka_partition
