WITH upgrades AS (
    SELECT user_id, min(updated_at)::DATE AS upgrade_date
    FROM user_updates u JOIN accounts a USING (user_id)
    WHERE a.user_type = 'trial' AND u.user_type IN ('paid', 'enterprise')
    GROUP BY ALL
),
days AS (
    SELECT user_id, feature, upgrade_date, event_date, week_start, count(*) AS n
    FROM all_uses JOIN upgrades USING (user_id) WHERE event_date <= upgrade_date GROUP BY ALL
),
so_far AS (
    SELECT user_id, feature, d.upgrade_date, d.event_date,
           sum(o.n) AS n, count(DISTINCT o.week_start) AS weeks
    FROM days d JOIN days o USING (user_id, feature) WHERE o.event_date <= d.event_date GROUP BY ALL
),
changes AS (
    SELECT user_id, feature, upgrade_date, adoption_tier, event_date AS valid_from
    FROM so_far
    JOIN tier_bands ON n BETWEEN min_uses AND max_uses AND weeks BETWEEN min_weeks AND max_weeks
    QUALIFY tier_rank <> lag(tier_rank, 1, 0) OVER (PARTITION BY user_id, feature ORDER BY n)
)
SELECT *, upgrade_date - valid_from AS days_in_tier
FROM changes QUALIFY valid_from = max(valid_from) OVER (PARTITION BY user_id, feature)
