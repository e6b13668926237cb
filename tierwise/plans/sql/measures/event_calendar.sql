SELECT user_id, feature, event_time, event_date, week_start FROM uses
