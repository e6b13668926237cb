SELECT user_id, feature, week_start, uses_this_week, prev_week_uses
FROM pair_weeks
SEMI JOIN (SELECT user_id, feature, week_start + 7 AS week_start FROM uses)
USING (user_id, feature, week_start)
