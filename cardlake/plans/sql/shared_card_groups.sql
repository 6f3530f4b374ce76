WITH RECURSIVE uses AS (
    SELECT user_id, card_number, count(*) FILTER (is_fraud = 'Yes') AS frauds
    FROM card_transactions WHERE user_id <> '' AND card_number <> '' GROUP BY ALL
), reach (user_id, other) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT reach.user_id, sharer.user_id
    FROM reach JOIN uses ON uses.user_id = reach.other JOIN uses AS sharer USING (card_number)
), members AS (
    SELECT user_id, min(other) AS group_id FROM reach GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT user_id) AS group_users,
           count(DISTINCT card_number) AS group_cards, sum(frauds)::BIGINT AS group_fraud_count
    FROM members JOIN uses USING (user_id) GROUP BY ALL
) USING (group_id)
