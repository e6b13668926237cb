SELECT * FROM csv_events
