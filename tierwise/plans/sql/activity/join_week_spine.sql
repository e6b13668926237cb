SELECT user_id, feature, week_start, count(event_time) AS uses_this_week
FROM pair_counts
JOIN (SELECT DISTINCT user_id, week_start FROM uses) USING (user_id)
LEFT JOIN uses USING (user_id, feature, week_start)
GROUP BY ALL
