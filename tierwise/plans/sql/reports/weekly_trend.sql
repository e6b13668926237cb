SELECT user_id, feature, week_start, uses_this_week, cumulative_uses, prev_week_uses,
       next_week_uses, wow_delta, usage_trend, two_week_growth_streak
FROM week_trends
