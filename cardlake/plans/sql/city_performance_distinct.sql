SELECT * FROM city_performance_totals
