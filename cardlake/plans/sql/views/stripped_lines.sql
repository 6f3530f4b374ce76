-- The lines of the consumer's folder without surrounding white space.
SELECT file_name, line_no, file_name LIKE 'part-%.csv%' AS name_matches,
       regexp_replace(line_text, '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g') AS line_text
FROM export_csv_lines
