WITH spine AS (
    SELECT user_id, feature, first_use_date,
           unnest(generate_series(first_use_date, last_use_date, INTERVAL 1 DAY))::DATE
               AS event_date
    FROM pair_counts
)
SELECT user_id, feature, event_date, coalesce(d.daily_uses, 0) AS daily_uses,
       round(avg(100 * coalesce(d.daily_uses, 0)) OVER week) / 100 AS rolling_7day_avg
FROM spine LEFT JOIN pair_days d USING (user_id, feature, event_date)
WINDOW week AS (PARTITION BY user_id, feature ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
