SELECT * EXCLUDE (kafka_partition, kafka_offset) FROM bronze_messages
