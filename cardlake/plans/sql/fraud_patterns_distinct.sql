SELECT * FROM fraud_patterns_totals
