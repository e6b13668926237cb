SELECT user_id, feature, week_start, uses_this_week, next_week_uses FROM pair_weeks
