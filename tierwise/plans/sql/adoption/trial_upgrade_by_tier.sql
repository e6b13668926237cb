WITH trials AS (
    SELECT user_id, feature, count(*) AS n, count(DISTINCT week_start) AS weeks
    FROM uses JOIN accounts USING (user_id)
    WHERE user_type = 'trial' AND event_date - signup_date BETWEEN 0 AND 13 GROUP BY ALL
),
paying AS (SELECT user_id FROM user_updates WHERE user_type IN ('paid', 'enterprise'))
SELECT feature, adoption_tier, count(*) AS trial_users,
       count(*) FILTER (user_id IN (FROM paying)) AS upgraded_users,
       round(avg(if(user_id IN (FROM paying), 1000, 0))) / 10 AS upgrade_pct
FROM trials
JOIN tier_bands ON n BETWEEN min_uses AND max_uses AND weeks BETWEEN min_weeks AND max_weeks
GROUP BY feature, adoption_tier
