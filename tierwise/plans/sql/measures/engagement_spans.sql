SELECT user_id, feature, last_use_date - first_use_date AS engagement_span_days FROM pair_counts
