SELECT * FROM (
    SELECT file_name, 0 AS line_no, 'header lacks ' || array_to_string(lacks, ', ') AS reason
    FROM source_headers WHERE len(lacks) > 0
    UNION ALL
    SELECT file_name, line_no, if(reject_reason = 'header', 'no header', 'bad ' || reject_reason)
    FROM source_rows WHERE reject_reason IS NOT NULL
)
QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
