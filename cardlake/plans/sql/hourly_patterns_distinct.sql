SELECT * FROM hourly_patterns_totals
