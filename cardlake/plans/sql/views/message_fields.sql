-- The last value of each top-level name in each message.
SELECT kafka_partition, kafka_offset, kafka_timestamp, field.key AS field_name,
       field.value ->> '$' AS field_text,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN if(regexp_full_match(field_text, '-?\d+'), 'integer', 'decimal')
            ELSE lower(field.type) END AS json_type,
       json_type = 'null' OR CASE
            WHEN field_name IN ('year', 'month', 'day') THEN json_type = 'integer'
            WHEN field_name = 'amount' THEN json_type IN ('integer', 'decimal')
            ELSE json_type = 'string' END AS fits
FROM message_objects, json_each(object) AS field
QUALIFY field.id = max(field.id) OVER (PARTITION BY kafka_partition, kafka_offset, field.key)
