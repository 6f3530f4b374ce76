-- Every message, with its text if that is one JSON object. DuckDB alone would also accept NaN,
-- Infinity and trailing commas, so those are looked for outside of strings.
SELECT kafka_partition, kafka_offset, message_key, message_value,
       make_timestamp(epoch_us(kafka_timestamp)) AS kafka_timestamp,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
                regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN body END AS object
FROM (SELECT *, try(decode(message_value)) AS body FROM txn_messages)
