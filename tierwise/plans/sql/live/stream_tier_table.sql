SELECT user_id, feature, total_uses, active_days, active_weeks, first_use_date, last_use_date,
       adoption_tier
FROM pairs
