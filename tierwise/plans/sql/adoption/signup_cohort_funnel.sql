WITH members AS (
    SELECT user_id, date_trunc('month', signup_date)::DATE AS signup_month,
           count(*) OVER (PARTITION BY signup_month) AS cohort_users
    FROM accounts WHERE signup_date IS NOT NULL
)
SELECT signup_month, feature, cohort_users, count(*) AS total_ever_used,
       count(*) FILTER (tier_rank > 1) AS reached_occasional,
       count(*) FILTER (tier_rank > 2) AS reached_regular,
       count(*) FILTER (tier_rank > 3) AS reached_power_user,
       round(avg(if(tier_rank > 3, 1000, 0))) / 10 AS pct_to_power_user
FROM pairs JOIN members USING (user_id) GROUP BY ALL
