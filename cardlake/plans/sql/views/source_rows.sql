-- The data lines of the source files, typed, with the reason to reject each.
SELECT file_name, line_no, c[1] AS user_id, c[2] AS card_number,
       if(regexp_full_match(c[3], ' *[+-]?\d+ *'), try_cast(c[3] AS INT), NULL) AS year,
       if(regexp_full_match(c[4], ' *[+-]?\d+ *'), try_cast(c[4] AS INT), NULL) AS month,
       if(regexp_full_match(c[5], ' *[+-]?\d+ *'), try_cast(c[5] AS INT), NULL) AS day,
       c[6] AS time,
       if(regexp_full_match(c[7], '[ 0-9eE.+-]+') AND isfinite(try_cast(c[7] AS DOUBLE)),
          try_cast(c[7] AS DOUBLE), NULL) AS amount,
       c[8] AS use_chip, c[9] AS merchant_name, c[10] AS merchant_city, c[11] AS merchant_state,
       c[12] AS zip_code, c[13] AS mcc, c[14] AS errors, c[15] AS is_fraud,
       CASE WHEN lacks IS DISTINCT FROM [] THEN 'header' WHEN year IS NULL THEN 'year'
            WHEN month IS NULL THEN 'month' WHEN day IS NULL THEN 'day'
            WHEN amount IS NULL THEN 'amount' END AS reject_reason
FROM (SELECT file_name, line_no, lacks, [cells[place] FOR place IN places] AS c
      FROM source_cells LEFT JOIN source_headers USING (file_name)
      WHERE line_no > 0 AND line_text <> '')
