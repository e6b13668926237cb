SELECT user_id, feature, week_start, uses_this_week, prev_week_uses, usage_trend FROM week_trends
