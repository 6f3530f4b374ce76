SELECT * FROM user_behavior_totals
