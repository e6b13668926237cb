SELECT user_id, feature, week_start, uses_this_week, two_week_growth_streak FROM week_trends
