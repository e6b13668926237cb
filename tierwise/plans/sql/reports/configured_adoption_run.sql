WITH runs (run_name, occasional_uses, regular_uses, regular_weeks, power_uses, power_weeks) AS (
    VALUES ('engagement', 3, 10, 3, 25, 5), ('mapped', 2, 6, 2, 15, 3)
),
taken AS (
    SELECT 'engagement' AS run_name, user_id, feature, event_date
    FROM delivered_uses WHERE NOT from_batch AND event_type = 'engagement'
    UNION ALL
    SELECT 'mapped', user_id::VARCHAR, event_type, ts::DATE
    FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
),
counted AS (
    SELECT run_name, user_id, feature, count(*) AS n,
           count(DISTINCT date_trunc('week', event_date)) AS weeks
    FROM taken WHERE event_date <= DATE '2025-01-31' GROUP BY ALL
),
funnels AS (
    SELECT run_name, feature, sum(n)::BIGINT AS total_uses, count(*) AS total_ever_used,
           count(*) FILTER (n >= occasional_uses) AS reached_occasional,
           count(*) FILTER (
               n >= regular_uses AND weeks >= if(n < power_uses, regular_weeks, power_weeks)
           ) AS reached_regular,
           count(*) FILTER (n >= power_uses AND weeks >= power_weeks) AS reached_power_user,
           round(1000 * reached_power_user / total_ever_used) / 10 AS pct_to_power_user
    FROM counted JOIN runs USING (run_name) GROUP BY run_name, feature
)
SELECT *, dense_rank() OVER (PARTITION BY run_name ORDER BY pct_to_power_user DESC) AS power_user_rank
FROM funnels
