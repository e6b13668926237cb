WITH qualifying AS (
    SELECT user_id, feature, event_time, event_date - min(event_date) OVER so_far AS days
    FROM uses
    WINDOW so_far AS (PARTITION BY user_id, feature ORDER BY event_time RANGE UNBOUNDED PRECEDING)
    QUALIFY count(*) OVER so_far >= 25 AND count(DISTINCT week_start) OVER so_far >= 5
)
SELECT user_id, feature, min(event_time) AS reached_at, min(days) AS days_to_power_user
FROM qualifying GROUP BY ALL
