WITH durations AS (
    SELECT feature, days_since_first_use IS NOT NULL AS converts,
           coalesce(days_since_first_use, as_of - first_use_date) AS days
    FROM log_end, pair_counts
    LEFT JOIN (FROM tier_arrivals WHERE adoption_tier = 'power_user') USING (user_id, feature)
),
steps AS (
    SELECT feature, t.days AS days_since_first_use, count(*) AS at_risk,
           count(*) FILTER (d.converts AND d.days = t.days) AS converted
    FROM (SELECT DISTINCT feature, days FROM durations WHERE converts) t
    JOIN durations d USING (feature)
    WHERE d.days >= t.days GROUP BY ALL
)
SELECT *, 1 - product(1 - converted / at_risk)
              OVER (PARTITION BY feature ORDER BY days_since_first_use) AS conversion_probability
FROM steps
