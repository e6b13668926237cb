SELECT user_id, feature, total_uses, active_weeks, last_use_date, as_of - last_use_date AS idle_days
FROM pairs, log_end WHERE adoption_tier = 'regular' AND idle_days >= 14
