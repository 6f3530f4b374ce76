SELECT file_name, line_no, reject_reason FROM source_rows WHERE reject_reason IS NOT NULL
UNION ALL BY NAME
SELECT * FROM source_rows WHERE reject_reason IS NULL
