SELECT DISTINCT (money * 100)::BIGINT AS threshold_cents, count(*) OVER flagged AS flagged_count,
       count(*) FILTER (fraud) OVER flagged AS caught_count,
       (sum(if(fraud, money * 100, 0)) OVER flagged)::BIGINT AS caught_cents,
       caught_count / flagged_count AS rule_precision,
       caught_count / nullif(count(*) FILTER (fraud) OVER (), 0) AS rule_recall
FROM deliveries WHERE amount IS NOT NULL AND is_fraud IN ('Yes', 'No')
WINDOW flagged AS (ORDER BY money DESC)
