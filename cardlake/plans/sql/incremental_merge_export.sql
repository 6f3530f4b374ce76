SELECT run_month, count(DISTINCT file_name) AS new_files,
       count(*) FILTER (is_data AND is_whole) AS rows_added,
       (sum(rows_added) OVER (ORDER BY run_month))::BIGINT AS export_rows
FROM (SELECT file_name,
             date_trunc('month', make_timestamp(epoch_us(min(committed_at))))::DATE AS run_month
      FROM export_commit_log GROUP BY file_name)
LEFT JOIN committed_lines USING (file_name)
GROUP BY run_month
