SELECT user_id, feature, uses_this_week AS this_week_uses, prev_week_uses, wow_delta,
       if(usage_trend = 'new', 'new_this_week', usage_trend) AS usage_trend
FROM week_trends WHERE recency_rank = 1
