SELECT feature, round(avg(if(tier_rank > 1, 1000, 0))) / 10 AS pct_to_occasional,
       round(avg(if(tier_rank > 2, 1000, 0))) / 10 AS pct_to_regular,
       round(avg(if(tier_rank > 3, 1000, 0))) / 10 AS pct_to_power_user,
       round(avg(if(tier_rank > 2, 1000, 0)) FILTER (tier_rank > 1)) / 10
           AS occasional_to_regular_pct,
       round(avg(if(tier_rank > 3, 1000, 0)) FILTER (tier_rank > 2)) / 10 AS regular_to_power_pct
FROM pairs GROUP BY feature
