SELECT * EXCLUDE (unique_users) FROM weekend_analysis_totals
