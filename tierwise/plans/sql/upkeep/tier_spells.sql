WITH days AS (
    SELECT user_id, feature, event_date, week_start, count(*) AS n FROM all_uses GROUP BY ALL
),
so_far AS (
    SELECT user_id, feature, d.event_date, sum(o.n) AS n, count(DISTINCT o.week_start) AS weeks
    FROM days d JOIN days o USING (user_id, feature) WHERE o.event_date <= d.event_date GROUP BY ALL
),
changes AS (
    SELECT user_id, feature, adoption_tier, event_date AS valid_from
    FROM so_far
    JOIN tier_bands ON n BETWEEN min_uses AND max_uses AND weeks BETWEEN min_weeks AND max_weeks
    QUALIFY tier_rank <> lag(tier_rank, 1, 0) OVER (PARTITION BY user_id, feature ORDER BY n)
)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id, feature ORDER BY valid_from) AS valid_to
FROM changes
