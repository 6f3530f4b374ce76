WITH RECURSIVE edges AS (
    SELECT unnest(['user', 'merchant']) AS node_kind,
           unnest([user_id, merchant_name]) AS node_name,
           unnest([merchant_name, user_id]) AS neighbour, fraud
    FROM deliveries WHERE user_id <> '' AND merchant_name <> ''
), scores AS (
    SELECT 0 AS step, node_kind, node_name, count(DISTINCT neighbour) AS neighbour_count,
           avg(fraud::INT) AS own_risk, avg(fraud::INT) AS spread_risk
    FROM edges GROUP BY node_kind, node_name
    UNION ALL
    SELECT step + 1, edges.node_kind, edges.node_name, count(DISTINCT neighbour),
           avg(fraud::INT), 0.15 * avg(fraud::INT) + 0.85 * avg(spread_risk)
    FROM edges JOIN scores ON scores.node_name = neighbour AND scores.node_kind <> edges.node_kind
    WHERE step < 10 GROUP BY step, edges.node_kind, edges.node_name
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 10
