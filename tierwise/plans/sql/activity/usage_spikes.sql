SELECT user_id, feature, d.event_date, d.daily_uses,
       round(100 * sum(o.daily_uses) / 7) / 100 AS daily_rate
FROM pair_days d JOIN pair_days o USING (user_id, feature)
WHERE d.daily_uses >= 10 AND d.event_date - o.event_date BETWEEN 0 AND 6
GROUP BY user_id, feature, d.event_date, d.daily_uses
HAVING 7 * d.daily_uses >= 3 * sum(o.daily_uses)
