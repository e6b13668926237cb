SELECT user_id, feature, event_date, daily_uses FROM pair_days
