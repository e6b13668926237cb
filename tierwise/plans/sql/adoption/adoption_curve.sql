WITH steps AS (
    SELECT feature, adoption_tier, days_since_first_use, count(*) AS users_reached
    FROM tier_arrivals GROUP BY ALL
)
SELECT feature, adoption_tier, s.days_since_first_use, s.users_reached,
       sum(o.users_reached)::BIGINT AS cumulative_users,
       round(1000 * sum(o.users_reached) / max(everyone)) / 10 AS cumulative_pct
FROM steps s
JOIN steps o USING (feature, adoption_tier)
JOIN (SELECT feature, count(*) AS everyone FROM pair_counts GROUP BY ALL) USING (feature)
WHERE o.days_since_first_use <= s.days_since_first_use
GROUP BY ALL
