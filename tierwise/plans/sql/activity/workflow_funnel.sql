WITH moments AS (SELECT DISTINCT user_id, feature, event_time FROM uses),
one AS (
    SELECT user_id, 1::BIGINT AS steps_reached, event_time AS started_at, event_time AS reached_at
    FROM moments WHERE feature = 'search'
),
two AS (
    SELECT user_id, 2, started_at, min(event_time) AS reached_at
    FROM one JOIN moments USING (user_id)
    WHERE feature = 'reporting' AND event_time > one.reached_at
    GROUP BY user_id, started_at
),
three AS (
    SELECT user_id, 3, started_at, min(event_time)
    FROM two JOIN moments USING (user_id)
    WHERE feature = 'export' AND event_time > two.reached_at
    GROUP BY user_id, started_at
)
SELECT DISTINCT ON (user_id) *
FROM (FROM one UNION ALL FROM two UNION ALL FROM three)
WHERE reached_at <= started_at + INTERVAL 14 DAY
ORDER BY steps_reached DESC, started_at
