SELECT user_id, feature, user_type, total_uses, active_weeks, adoption_tier, tier_rank FROM pairs
