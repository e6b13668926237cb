SELECT feature, count(*) FILTER (user_type = 'trial') AS trial_users_total,
       count(*) FILTER (user_type = 'trial' AND tier_rank > 3) AS trial_power_users,
       round(avg(if(tier_rank > 3, 1000, 0)) FILTER (user_type = 'trial')) / 10
           AS trial_to_power_pct
FROM pairs GROUP BY feature
