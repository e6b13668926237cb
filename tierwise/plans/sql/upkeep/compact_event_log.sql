SELECT user_id, feature, event_type, event_time, event_date, batch_id, row_no FROM delivered_uses
