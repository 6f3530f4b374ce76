WITH uses AS (
    SELECT *, min(event_second) FILTER (fraud) OVER (PARTITION BY card_number) - event_second
                  BETWEEN 86400 AND 30 * 86400 AS exposes
    FROM deliveries WHERE event_time IS NOT NULL AND card_number <> ''
)
SELECT merchant_name, merchant_city, count(DISTINCT card_number) FILTER (exposes) AS exposed_cards,
       count(DISTINCT card_number) AS all_cards, exposed_cards / all_cards AS exposed_share,
       min(event_time) FILTER (exposes) AS first_exposure,
       max(event_time) FILTER (exposes) AS last_exposure
FROM uses WHERE merchant_name <> ''
GROUP BY merchant_name, merchant_city HAVING exposed_cards >= 2
