SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS line_position, line_text
FROM merge_lines WHERE is_kept OR file_name = header_file AND line_no = 0
QUALIFY count(*) OVER () > 1
