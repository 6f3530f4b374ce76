WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY use_chip) AS all_rows,
           list_distinct([nullif(trim(piece, ' '), '') FOR piece IN split(errors, ',')]) AS types
    FROM deliveries
)
SELECT error_type, use_chip, count(*) AS error_count,
       count(DISTINCT nullif(user_id, '')) AS affected_users,
       count(*) FILTER (fraud) AS fraud_count, 100 * count(*) / max(all_rows) AS error_rate
FROM (SELECT *, unnest(if(len(types) > 0, types, ['Unspecified'])) AS error_type
      FROM named WHERE failed)
GROUP BY error_type, use_chip
