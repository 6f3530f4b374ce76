-- All lines of the committed files that have the right header, with their cells.
WITH marked AS (
    SELECT *, line_text = 'message_key,kafka_timestamp,user_id,card_number,year,month,day,time,'
        || 'amount,use_chip,merchant_name,merchant_city,merchant_state,zip_code,mcc,errors,'
        || 'is_fraud,ingested_at,source,transaction_datetime,hour,is_weekend,amount_category,'
        || 'processing_time' AS is_header,
        regexp_extract_all(',' || line_text, ',((?:"(?:[^"\\]|\\.)*"?)?[^,]*)', 1) AS raw
    FROM stripped_lines SEMI JOIN export_commit_log USING (file_name)
)
SELECT file_name, line_no, line_text <> '' AND NOT is_header AS is_data,
       len(raw) = 24 AND list_bool_and(
           [cell NOT LIKE '"%' OR regexp_matches(cell, '^"([^"\\]|\\.)*"') FOR cell IN raw]
       ) AS is_whole,
       [nullif(if(cell LIKE '"%',
                  regexp_replace(regexp_extract(cell, '^"((?:[^"\\]|\\.)*)"(.*)', 1), '\\(["\\])', '\1', 'g')
                      || regexp_extract(cell, '^"((?:[^"\\]|\\.)*)"(.*)', 2),
                  cell), '') FOR cell IN raw] AS c
FROM marked
QUALIFY bool_or(is_header AND line_no = 0) OVER (PARTITION BY file_name)
