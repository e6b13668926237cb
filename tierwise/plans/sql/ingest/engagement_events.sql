SELECT * FROM warehouse_events WHERE event_type = 'engagement'
