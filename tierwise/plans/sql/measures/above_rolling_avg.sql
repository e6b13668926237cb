SELECT user_id, feature, d.event_date, d.daily_uses,
       (sum(d.daily_uses - o.daily_uses) >= 0)::BIGINT AS above_rolling_avg
FROM pair_days d JOIN pair_days o USING (user_id, feature)
WHERE d.day_number - o.day_number BETWEEN 0 AND 6 GROUP BY ALL
