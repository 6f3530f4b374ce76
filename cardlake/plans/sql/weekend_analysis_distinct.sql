SELECT * FROM weekend_analysis_totals
