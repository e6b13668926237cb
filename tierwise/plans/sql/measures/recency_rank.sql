SELECT user_id, feature, week_start, uses_this_week, recency_rank FROM pair_weeks
