SELECT user_id, feature, d.event_date, d.daily_uses,
       1 + count(*) FILTER (o.daily_uses > d.daily_uses) AS daily_use_rank
FROM pair_days d JOIN pair_days o USING (user_id, feature) GROUP BY ALL
