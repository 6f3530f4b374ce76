SELECT file_name, count(logged) > 0 AS committed, file_name LIKE 'part-%.csv%' AS name_matches,
       coalesce(max(if(line_text = header, 'same', 'different'))
                    FILTER (line_no = 0 AND line_text <> ''), 'none') AS header_state,
       count(line_no) AS line_count, count(*) FILTER (line_text = '') AS blank_lines,
       count(*) FILTER (is_kept) AS kept_lines,
       count(*) FILTER (is_data AND NOT is_kept) AS malformed_lines
FROM merge_lines
FULL JOIN (SELECT DISTINCT file_name, true AS logged FROM export_commit_log) USING (file_name)
GROUP BY file_name
