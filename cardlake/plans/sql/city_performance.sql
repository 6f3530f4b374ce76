SELECT * EXCLUDE (unique_users, unique_merchants) FROM city_performance_totals
