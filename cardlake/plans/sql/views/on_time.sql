-- The transactions that arrived within a day of their event time.
SELECT * FROM deliveries
WHERE kafka_timestamp BETWEEN event_time - INTERVAL 24 HOUR AND event_time + INTERVAL 24 HOUR
