SELECT * FROM bronze_messages
QUALIFY kafka_offset >= min(kafka_offset) FILTER (kafka_timestamp >= TIMESTAMP '2024-03-01')
                            OVER (PARTITION BY kafka_partition)
