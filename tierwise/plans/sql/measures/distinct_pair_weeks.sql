SELECT user_id, feature, week_start FROM numbered_weeks
