WITH RECURSIVE links AS (
    SELECT card_number, merchant_name, count(*) AS fraud_count, sum(amount) AS fraud_amount
    FROM card_transactions WHERE is_fraud = 'Yes' AND card_number <> '' AND merchant_name <> ''
    GROUP BY ALL
), peeled AS (
    SELECT *, 2::BIGINT AS card_links, 2::BIGINT AS merchant_links, false AS stable FROM links
    UNION ALL
    SELECT *, min(least(card_links, merchant_links)) OVER () >= 2
    FROM (SELECT card_number, merchant_name, fraud_count, fraud_amount,
                 count(*) OVER (PARTITION BY card_number) AS card_links,
                 count(*) OVER (PARTITION BY merchant_name) AS merchant_links
          FROM peeled WHERE NOT stable AND peeled.card_links >= 2 AND peeled.merchant_links >= 2)
)
SELECT card_number, merchant_name, card_links, merchant_links, fraud_count, fraud_amount
FROM peeled WHERE stable
