SELECT user_id, feature, week_start, uses_this_week, usage_trend FROM week_trends
