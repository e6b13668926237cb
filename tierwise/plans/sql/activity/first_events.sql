SELECT user_id, feature, first_use_date, first_use_time FROM pair_counts
