SELECT user_id, feature, week_start, uses_this_week FROM pair_weeks WHERE recency_rank = 2
