SELECT batch_month, merchant_name, merchant_city, mcc, count(*) AS transaction_count,
       sum(amount) AS total_amount, count(*) FILTER (fraud) AS fraud_count,
       CASE batch_month WHEN min(arrival_month) THEN 'inserted'
            WHEN max(arrival_month) THEN 'replaced' ELSE 'kept' END AS upsert_action
FROM (SELECT DISTINCT arrival_month AS batch_month FROM deliveries)
JOIN deliveries ON arrival_month <= batch_month
GROUP BY batch_month, merchant_name, merchant_city, mcc
