WITH cells AS (
    SELECT *, field_name NOT IN ('year', 'month', 'day', 'amount') AS is_text
    FROM (SELECT date_trunc('month', make_timestamp(epoch_us(kafka_timestamp)))::DATE AS arrival_month,
                 (amount + 0)::VARCHAR AS amount,
                 COLUMNS(* EXCLUDE (delivery_id, message_key, kafka_timestamp, amount))::VARCHAR
          FROM card_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (arrival_month))))
)
SELECT arrival_month, field_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (cell = ''), NULL) AS empty_count,
       if(is_text, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% '), NULL) AS padded_count,
       if(is_text, max(length(cell)), NULL) AS max_length
FROM cells GROUP BY arrival_month, field_name, is_text
