SELECT user_id, feature, tier_rank FROM pairs
