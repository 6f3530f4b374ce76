WITH split AS (
    SELECT *, regexp_extract_all(',' || line_text, ',((?:"(?:[^"\\]|\\.)*"?)?[^,]*)', 1) AS raw,
           [nullif(if(cell LIKE '"%',
                      regexp_replace(regexp_extract(cell, '^"((?:[^"\\]|\\.)*)"(.*)', 1), '\\(["\\])', '\1', 'g')
                          || regexp_extract(cell, '^"((?:[^"\\]|\\.)*)"(.*)', 2),
                      cell), '') FOR cell IN raw] AS cells
    FROM stripped_lines SEMI JOIN export_commit_log USING (file_name) WHERE line_text <> ''
), headers AS (
    SELECT file_name, arg_min(line_text, line_no) AS header, arg_min(cells, line_no) AS names,
           ['message_key', 'kafka_timestamp', 'user_id', 'card_number', 'year', 'month', 'day', 'time',
            'amount', 'use_chip', 'merchant_name', 'merchant_city', 'merchant_state', 'zip_code',
            'mcc', 'errors', 'is_fraud', 'ingested_at', 'source'] AS needed
    FROM split GROUP BY file_name
), located AS (
    SELECT file_name, line_no, [cells[list_position(names, name)] FOR name IN needed] AS c
    FROM split JOIN headers USING (file_name)
    WHERE list_sort([name FOR name IN names IF list_contains(needed, name)]) = list_sort(needed)
      AND line_text <> header AND len(cells) = len(names)
      AND list_bool_and([cell NOT LIKE '"%' OR regexp_matches(cell, '^"([^"\\]|\\.)*"') FOR cell IN raw])
), typed AS (
    SELECT file_name, line_no, c[1] AS message_key,
           if(regexp_full_match(c[2], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
              make_timestamp(epoch_us(try_cast(c[2] AS TIMESTAMPTZ))), NULL) AS kafka_timestamp,
           c[3] AS user_id, c[4] AS card_number,
           if(regexp_full_match(c[5], ' *[+-]?\d+ *'), try_cast(c[5] AS INT), NULL) AS year,
           if(regexp_full_match(c[6], ' *[+-]?\d+ *'), try_cast(c[6] AS INT), NULL) AS month,
           if(regexp_full_match(c[7], ' *[+-]?\d+ *'), try_cast(c[7] AS INT), NULL) AS day,
           c[8] AS time,
           if(regexp_full_match(c[9], '[ 0-9eE.+-]+') AND isfinite(try_cast(c[9] AS DOUBLE)),
              try_cast(c[9] AS DOUBLE), NULL) AS amount,
           c[10] AS use_chip, c[11] AS merchant_name, c[12] AS merchant_city, c[13] AS merchant_state,
           c[14] AS zip_code, c[15] AS mcc, c[16] AS errors, c[17] AS is_fraud, c[18] AS ingested_at,
           c[19] AS source
    FROM located
    WHERE kafka_timestamp IS NOT NULL AND list_count([year, month, day, amount]) = list_count([c[5], c[6], c[7], c[9]])
)
SELECT *, concat_ws(' ', concat_ws('-', year, month, day), time) AS transaction_datetime,
       try_cast(regexp_extract(time, '^ *([+-]?\d+) *(:|$)', 1) AS INT) AS hour,
       if(year BETWEEN 1000 AND 9999 AND isodow(try(make_date(year, month, day))) >= 6, 'Yes', 'No')
           AS is_weekend,
       CASE WHEN amount < 50 THEN 'Small' WHEN amount < 500 THEN 'Medium'
            WHEN amount < 2000 THEN 'Large' ELSE 'Very Large' END AS amount_category
FROM typed
