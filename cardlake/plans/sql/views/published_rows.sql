-- The rows of the source files in which no line is rejected.
SELECT nullif(user_id, '') AS message_key, * EXCLUDE (file_name, line_no, reject_reason),
       'csv_producer' AS source
FROM source_rows
QUALIFY count(reject_reason) OVER (PARTITION BY file_name) = 0
