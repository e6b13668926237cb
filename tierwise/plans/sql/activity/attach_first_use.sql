SELECT user_id, feature, event_time, event_date, week_start, first_use_date,
       event_date - first_use_date AS days_since_first_use
FROM uses JOIN pair_counts USING (user_id, feature)
