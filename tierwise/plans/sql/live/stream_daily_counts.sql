SELECT feature, event_date, count(*) AS daily_uses, count(DISTINCT user_id) AS active_users
FROM all_uses WHERE from_batch GROUP BY ALL
