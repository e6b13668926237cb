WITH changes AS (
    SELECT DISTINCT ON (user_id, updated_at) * FROM user_updates ORDER BY update_id DESC
)
SELECT feature,
       coalesce(if(c.user_id IS NULL, a.user_type, c.user_type), 'unknown') AS user_type,
       count(*) AS total_uses, count(DISTINCT u.user_id) AS active_users
FROM uses u
ASOF LEFT JOIN changes c ON u.user_id = c.user_id AND u.event_time >= c.updated_at
LEFT JOIN accounts a ON u.user_id = a.user_id
GROUP BY 1, 2
