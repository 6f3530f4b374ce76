WITH spellings AS (
    SELECT merchant_name, count(*) AS spelling_count, sum(amount) AS amount,
           trim(regexp_replace(lower(nfc_normalize(merchant_name)), ' +', ' ', 'g'), ' ') AS form
    FROM card_transactions GROUP BY merchant_name
)
SELECT merchant_name,
       first(merchant_name) OVER (alike ORDER BY spelling_count DESC, merchant_name) AS canonical_name,
       spelling_count, (sum(spelling_count) OVER alike)::BIGINT AS combined_count,
       sum(amount) OVER alike AS combined_amount
FROM spellings WHERE form <> '' WINDOW alike AS (PARTITION BY form)
