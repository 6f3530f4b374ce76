SELECT * EXCLUDE (cities_visited, merchants_used) FROM user_behavior_totals
