SELECT feature, user_type, count(*) AS total_ever_used,
       count(*) FILTER (tier_rank > 1) AS reached_occasional,
       count(*) FILTER (tier_rank > 2) AS reached_regular,
       count(*) FILTER (tier_rank > 3) AS reached_power_user,
       round(avg(if(tier_rank > 1, 1000, 0))) / 10 AS pct_to_occasional,
       round(avg(if(tier_rank > 2, 1000, 0))) / 10 AS pct_to_regular,
       round(avg(if(tier_rank > 3, 1000, 0))) / 10 AS pct_to_power_user
FROM pairs GROUP BY ALL
