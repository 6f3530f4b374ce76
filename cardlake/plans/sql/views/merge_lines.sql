-- The stripped lines, with what the plain merge makes of each.
WITH header AS (
    SELECT min(file_name) AS header_file, arg_min(line_text, file_name) AS header
    FROM stripped_lines WHERE name_matches AND line_no = 0 AND line_text <> ''
)
SELECT *, name_matches AND line_no > 0 AND line_text <> '' AS is_data,
       if(file_name >= header_file, len(split(header, ',')), NULL) AS expected_width,
       len(split(line_text, ',')) AS found_width,
       is_data AND found_width IS NOT DISTINCT FROM expected_width AS is_kept
FROM stripped_lines, header
