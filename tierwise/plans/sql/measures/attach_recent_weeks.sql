SELECT user_id, feature, cumulative_uses AS total_uses, uses_this_week AS this_week_uses,
       prev_week_uses
FROM pair_weeks WHERE recency_rank = 1
