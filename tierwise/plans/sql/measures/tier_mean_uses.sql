SELECT feature,
       round(avg(10 * total_uses) FILTER (tier_rank = 4)) / 10 AS avg_uses_power_user,
       round(avg(10 * total_uses) FILTER (tier_rank = 3)) / 10 AS avg_uses_regular
FROM pairs GROUP BY feature
