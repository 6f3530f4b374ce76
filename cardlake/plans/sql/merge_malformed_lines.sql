SELECT file_name, line_no, expected_width, found_width, line_text
FROM merge_lines WHERE is_data AND NOT is_kept
