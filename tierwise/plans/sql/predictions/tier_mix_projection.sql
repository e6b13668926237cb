WITH RECURSIVE
states AS (SELECT DISTINCT feature, t.adoption_tier AS tier FROM pair_counts, tier_bands t),
moves AS (SELECT feature, from_tier, to_tier, count(*) AS n FROM month_steps GROUP BY ALL),
chances AS (
    SELECT a.feature, a.tier AS source, b.tier AS target,
           coalesce(sum(if(to_tier = b.tier, n, 0)) / sum(n), (a.tier = b.tier)::INT) AS chance
    FROM states a JOIN states b USING (feature)
    LEFT JOIN moves m ON m.feature = a.feature AND from_tier = a.tier
    GROUP BY a.feature, a.tier, b.tier
),
mixes (feature, months_ahead, adoption_tier, expected_users) AS (
    SELECT s.feature, 0::BIGINT, tier, count(to_tier)::DOUBLE
    FROM states s LEFT JOIN (FROM month_steps QUALIFY month_start = max(month_start) OVER ()) m
      ON m.feature = s.feature AND to_tier = tier
    GROUP BY s.feature, tier
    UNION ALL
    SELECT m.feature, months_ahead + 1, target, sum(expected_users * chance)
    FROM mixes m JOIN chances c ON c.feature = m.feature AND source = adoption_tier
    WHERE months_ahead < 12
    GROUP BY m.feature, months_ahead, target
)
SELECT * FROM mixes WHERE months_ahead > 0
