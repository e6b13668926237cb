SELECT user_id, feature, adoption_tier, week_start, uses_this_week AS this_week_uses,
       prev_week_uses, earlier_week_uses, as_of - last_use_date AS idle_days
FROM log_end, pairs JOIN pair_weeks USING (user_id, feature)
WHERE recency_rank = 1 AND uses_this_week < prev_week_uses AND prev_week_uses < earlier_week_uses
