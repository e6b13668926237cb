WITH counted AS (
    SELECT feature,
           uses_this_week < prev_week_uses AND prev_week_uses < earlier_week_uses AS declining,
           NOT EXISTS (FROM pair_days d
                       WHERE d.user_id = w.user_id AND d.feature = w.feature
                         AND d.event_date - w.last_date BETWEEN 1 AND 30) AS churned
    FROM pair_weeks w, log_end WHERE as_of - last_date >= 30
)
SELECT feature, count(*) FILTER (declining) AS declining_weeks,
       count(*) FILTER (declining AND churned) AS declining_churned,
       round(avg(if(churned, 1000, 0)) FILTER (declining)) / 10 AS declining_churn_pct,
       count(*) FILTER (NOT declining) AS other_weeks,
       count(*) FILTER (NOT declining AND churned) AS other_churned,
       round(avg(if(churned, 1000, 0)) FILTER (NOT declining)) / 10 AS other_churn_pct
FROM counted GROUP BY feature
