SELECT feature, month_start, from_tier, to_tier, count(*) AS user_count
FROM month_steps GROUP BY ALL
