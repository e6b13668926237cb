WITH early AS (
    SELECT user_id, feature, user_type, count(*) AS n, count(DISTINCT week_start) AS weeks
    FROM uses JOIN accounts USING (user_id)
    WHERE event_date - signup_date BETWEEN 0 AND 30 GROUP BY ALL
)
SELECT feature, count(*) AS total_ever_used, count(*) FILTER (tier_rank > 1) AS reached_occasional,
       count(*) FILTER (tier_rank > 2) AS reached_regular,
       count(*) FILTER (tier_rank > 3) AS reached_power_user,
       round(avg(if(tier_rank > 3, 1000, 0))) / 10 AS pct_to_power_user,
       count(*) FILTER (user_type = 'trial') AS trial_users_total,
       count(*) FILTER (user_type = 'trial' AND tier_rank > 3) AS trial_power_users,
       round(avg(if(tier_rank > 3, 1000, 0)) FILTER (user_type = 'trial')) / 10
           AS trial_to_power_pct
FROM early
JOIN tier_bands ON n BETWEEN min_uses AND max_uses AND weeks BETWEEN min_weeks AND max_weeks
GROUP BY feature
