SELECT user_id, feature, total_uses, first_use_date, last_use_date FROM pair_counts
