WITH stretches AS (
    SELECT user_id, first_hour, count(*) AS total_uses,
           count(*) FILTER (hour(event_time - to_hours(first_hour)) < 8) AS n
    FROM uses, range(24) hours (first_hour) GROUP BY ALL
)
SELECT user_id, total_uses, min(n) AS night_uses,
       round(1000 * min(n) / total_uses) / 10 AS night_pct
FROM stretches WHERE total_uses >= 100
GROUP BY user_id, total_uses HAVING 5 * night_uses >= total_uses
