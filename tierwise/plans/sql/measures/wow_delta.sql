SELECT user_id, feature, week_start, uses_this_week, wow_delta FROM week_trends
