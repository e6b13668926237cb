SELECT user_id, feature, first_use_date, total_uses AS total_lifetime_uses, active_days,
       last_use_date, last_use_date - first_use_date AS engagement_span_days
FROM pair_counts
