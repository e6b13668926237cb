SELECT user_id, feature, round(avg(100 * daily_uses)) / 100 AS uses_per_active_day
FROM pair_days GROUP BY ALL
