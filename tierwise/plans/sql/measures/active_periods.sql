SELECT user_id, feature, active_days, active_weeks FROM pair_counts
