WITH power AS (
    SELECT user_id, feature, count(*) OVER (PARTITION BY feature) AS n
    FROM pairs WHERE adoption_tier = 'power_user'
)
SELECT a.feature AS feature_a, b.feature AS feature_b, a.n AS power_users_a,
       count(*) AS power_users_both, round(1000 * count(*) / a.n) / 10 AS co_adoption_pct
FROM power a JOIN power b ON a.user_id = b.user_id AND a.feature <> b.feature
GROUP BY a.feature, b.feature, a.n
