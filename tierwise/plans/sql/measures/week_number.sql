SELECT user_id, feature, week_start, uses_this_week, week_number FROM numbered_weeks
