SELECT feature, user_type, count(*) AS total_ever_used,
       count(*) FILTER (tier_rank > 1) AS reached_occasional,
       count(*) FILTER (tier_rank > 2) AS reached_regular,
       count(*) FILTER (tier_rank > 3) AS reached_power_user
FROM pairs GROUP BY ALL
