WITH typed AS (
    SELECT date_trunc('month', event_date)::DATE AS month_start, feature AS name, user_id,
           coalesce(user_type, 'unknown') AS segment
    FROM uses LEFT JOIN accounts USING (user_id)
)
SELECT month_start,
       ['feature_segment', 'feature', 'segment', 'total'][grouping(name, segment) + 1] AS grain,
       coalesce(name, 'all') AS feature, coalesce(segment, 'all') AS user_type,
       count(*) AS total_uses, count(DISTINCT user_id) AS active_users
FROM typed GROUP BY month_start, CUBE (name, segment)
