SELECT d.user_id, d.feature, d.event_date, d.cumulative_uses, d.active_weeks, d.adoption_tier,
       before.adoption_tier AS previous_tier
FROM day_tiers d LEFT JOIN day_tiers before
  ON d.user_id = before.user_id AND d.feature = before.feature
 AND d.day_number = before.day_number + 1
