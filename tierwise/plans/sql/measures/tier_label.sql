SELECT user_id, feature, adoption_tier FROM pairs
