SELECT user_id, feature, event_date, daily_uses, cumulative_uses
FROM pair_days JOIN days_so_far USING (user_id, feature, event_date)
