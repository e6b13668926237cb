SELECT user_id, feature, total_uses, active_weeks, last_use_date, adoption_tier,
       greatest(25 - total_uses, 0) AS uses_needed, greatest(5 - active_weeks, 0) AS weeks_needed
FROM pairs, log_end
WHERE tier_rank < 4 AND total_uses >= 20 AND active_weeks >= 4 AND as_of - last_use_date < 14
