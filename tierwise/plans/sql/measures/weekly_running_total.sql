SELECT user_id, feature, week_start, uses_this_week, cumulative_uses FROM pair_weeks
