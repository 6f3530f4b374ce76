SELECT * FROM merchant_performance_totals
