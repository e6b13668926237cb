SELECT user_id, feature, event_date, count(*) AS daily_uses FROM all_uses GROUP BY ALL
