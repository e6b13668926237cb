SELECT feature, adoption_tier, count(*) AS users_reached,
       median(days_since_first_use) AS median_days
FROM tier_arrivals GROUP BY ALL
