SELECT user_id, feature, week_start, uses_this_week, cumulative_uses AS cumulative_uses_to_date,
       week_number
FROM pair_weeks
