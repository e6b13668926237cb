SELECT feature, u.event_date + shift AS event_date, count(*) FILTER (shift = 0) AS daily_uses,
       count(*) FILTER (shift = 7) AS uses_a_week_before
FROM uses u, (VALUES (0), (7)) shifts (shift)
GROUP BY 1, 2 HAVING daily_uses > 0
