WITH members AS (
    SELECT user_id, feature, date_trunc('week', first_use_date)::DATE AS cohort_week,
           unnest(generate_series(date_trunc('week', first_use_date), as_of, INTERVAL 7 DAY))::DATE
               AS week_start
    FROM pair_counts, log_end
)
SELECT feature, cohort_week, (week_start - cohort_week) // 7 AS weeks_since,
       count(*) AS cohort_users, count(uses_this_week) AS active_users,
       round(1000 * count(uses_this_week) / count(*)) / 10 AS retention_pct
FROM members LEFT JOIN numbered_weeks USING (user_id, feature, week_start)
GROUP BY ALL
