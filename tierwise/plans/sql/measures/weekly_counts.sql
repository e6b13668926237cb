SELECT user_id, feature, week_start, uses_this_week FROM numbered_weeks
