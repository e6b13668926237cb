SELECT d.user_id, d.feature, d.event_date AS last_use_date, d.event_date + 14 AS alert_date,
       back.event_date AS returned_date
FROM log_end, day_tiers d LEFT JOIN pair_days back
  ON d.user_id = back.user_id AND d.feature = back.feature AND back.day_number = d.day_number + 1
WHERE adoption_tier = 'regular' AND alert_date <= as_of
  AND (returned_date IS NULL OR returned_date > alert_date)
