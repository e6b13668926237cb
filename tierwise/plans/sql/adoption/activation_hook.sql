WITH grid AS (
    SELECT c.feature, a.user_id,
           a.user_id IN (SELECT user_id FROM pairs WHERE adoption_tier = 'power_user') AS power,
           EXISTS (FROM uses u WHERE u.user_id = a.user_id AND u.feature = c.feature
                                 AND u.event_date - a.signup_date BETWEEN 0 AND 13) AS early
    FROM feature_catalog c
    LEFT JOIN accounts a ON a.user_type = 'trial' AND a.signup_date IS NOT NULL
)
SELECT feature, count(user_id) FILTER (early) AS early_users,
       count(user_id) FILTER (early AND power) AS early_power_users,
       round(1000 * early_power_users / nullif(early_users, 0)) / 10 AS early_power_pct,
       count(user_id) FILTER (NOT early) AS other_users,
       count(user_id) FILTER (NOT early AND power) AS other_power_users,
       round(1000 * other_power_users / nullif(other_users, 0)) / 10 AS other_power_pct
FROM grid GROUP BY feature
