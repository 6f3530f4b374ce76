WITH mistyped AS (
    SELECT DISTINCT kafka_partition, kafka_offset, true AS is_mistyped FROM message_fields
    WHERE field_name IN ('year', 'month', 'day', 'amount') AND json_type <> 'null'
      AND (NOT fits OR field_name <> 'amount' AND try_cast(field_text AS INT) IS NULL)
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN coalesce(octet_length(message_value), 0) = 0 THEN 'empty'
            WHEN object IS NULL THEN 'not_object'
            WHEN is_mistyped THEN 'wrong_type'
            WHEN user_id IS NULL OR year IS NULL OR month IS NULL OR day IS NULL OR time IS NULL
                 OR amount IS NULL THEN 'incomplete'
            WHEN year NOT BETWEEN 1000 AND 9999 OR try(make_date(year, month, day)) IS NULL
                 OR NOT regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 THEN 'bad_event_time' END AS reason,
       octet_length(message_value)::INT AS value_bytes
FROM message_objects
JOIN decoded_messages USING (kafka_partition, kafka_offset)
LEFT JOIN mistyped USING (kafka_partition, kafka_offset)
WHERE reason IS NOT NULL
