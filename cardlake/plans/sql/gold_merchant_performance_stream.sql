SELECT * EXCLUDE (unique_users) FROM merchant_performance_totals
