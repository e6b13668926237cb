WITH everyone AS (SELECT user_id FROM uses UNION SELECT user_id FROM accounts),
dates AS (SELECT user_id, count(DISTINCT event_date) AS n FROM uses GROUP BY ALL)
SELECT user_id, coalesce(a.user_type, 'unknown') AS user_type,
       coalesce(sum(total_uses), 0)::BIGINT AS total_uses, coalesce(max(dates.n), 0) AS active_days,
       count(*) FILTER (tier_rank = 1) AS first_use_features,
       count(*) FILTER (tier_rank = 2) AS occasional_features,
       count(*) FILTER (tier_rank = 3) AS regular_features,
       count(*) FILTER (tier_rank = 4) AS power_user_features,
       first(feature ORDER BY total_uses DESC, feature) AS top_feature
FROM everyone
LEFT JOIN accounts a USING (user_id) LEFT JOIN dates USING (user_id) LEFT JOIN pairs USING (user_id)
GROUP BY 1, 2
