WITH totals AS (
    SELECT user_id, feature, count(*) AS total_uses, count(DISTINCT week_start) AS active_weeks,
           min(event_date) AS first_use_date, max(event_date) AS last_use_date
    FROM all_uses GROUP BY ALL
)
SELECT totals.*, adoption_tier, starting_tier
FROM totals
JOIN tier_bands ON total_uses BETWEEN min_uses AND max_uses
               AND active_weeks BETWEEN min_weeks AND max_weeks
LEFT JOIN (SELECT user_id, feature, adoption_tier AS starting_tier FROM pairs)
USING (user_id, feature)
