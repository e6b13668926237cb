WITH totals AS (
    SELECT user_id, feature, count(*) AS n, count(DISTINCT date_trunc('week', event_date)) AS weeks
    FROM csv_events GROUP BY ALL
)
SELECT feature, count(*) AS total_ever_used, count(*) FILTER (tier_rank > 1) AS reached_occasional,
       count(*) FILTER (tier_rank > 2) AS reached_regular,
       count(*) FILTER (tier_rank > 3) AS reached_power_user,
       round(1000 * reached_power_user / total_ever_used) / 10 AS pct_to_power_user,
       round(avg(if(tier_rank > 3, 1000, 0)) FILTER (user_type = 'trial')) / 10
           AS trial_to_power_pct,
       dense_rank() OVER (ORDER BY pct_to_power_user DESC) AS power_user_rank
FROM totals
JOIN tier_bands ON n BETWEEN min_uses AND max_uses AND weeks BETWEEN min_weeks AND max_weeks
LEFT JOIN csv_users USING (user_id)
GROUP BY feature
