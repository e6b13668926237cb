SELECT user_id, feature, week_start, uses_this_week, prev_week_uses, earlier_week_uses
FROM pair_weeks
