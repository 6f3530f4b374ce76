SELECT CASE WHEN is_data THEN 'broken_line'
            WHEN file_name IN (SELECT file_name FROM export_commit_log) THEN 'other_header'
            ELSE 'uncommitted' END AS reason,
       count(DISTINCT file_name) AS files, count(*) AS lines
FROM export_csv_lines LEFT JOIN committed_lines USING (file_name, line_no)
WHERE is_data IS NULL OR is_data AND NOT is_whole
GROUP BY reason
