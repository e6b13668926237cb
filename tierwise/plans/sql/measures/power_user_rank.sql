SELECT feature, round(avg(if(tier_rank > 3, 1000, 0))) / 10 AS pct_to_power_user,
       dense_rank() OVER (ORDER BY pct_to_power_user DESC) AS power_user_rank
FROM pairs GROUP BY feature
