SELECT c.feature, coalesce(user_type, 'unknown') AS user_type, count(*) AS accounts,
       count(first_use_date) AS tried_users,
       round(1000 * count(first_use_date) / count(*)) / 10 AS tried_pct,
       median(first_use_date - signup_date) FILTER (first_use_date >= signup_date)
           AS median_days_to_first_use
FROM (accounts a JOIN feature_catalog c ON true)
LEFT JOIN pair_counts p ON p.user_id = a.user_id AND p.feature = c.feature
GROUP BY 1, 2
