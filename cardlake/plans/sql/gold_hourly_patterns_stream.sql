SELECT * EXCLUDE (unique_users) FROM hourly_patterns_totals
