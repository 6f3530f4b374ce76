SELECT * EXCLUDE (unique_fraud_users) FROM fraud_patterns_totals
