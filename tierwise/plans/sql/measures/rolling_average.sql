SELECT user_id, feature, d.event_date, d.daily_uses,
       round(avg(100 * o.daily_uses)) / 100 AS rolling_7day_avg
FROM pair_days d JOIN pair_days o USING (user_id, feature)
WHERE d.day_number - o.day_number BETWEEN 0 AND 6 GROUP BY ALL
