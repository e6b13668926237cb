WITH compared AS (
    SELECT user_id, feature, week_start + shift AS monday,
           count(*) FILTER (shift = 0) AS now, count(*) FILTER (shift = 7) AS before
    FROM uses, (VALUES (0), (7)) shifts (shift) GROUP BY ALL
)
SELECT feature, monday AS week_start, count(*) FILTER (now > 0) AS active_users,
       count(*) FILTER (first_use_date >= monday) AS new_users,
       count(*) FILTER (before = 0 AND first_use_date < monday) AS returning_users,
       count(*) FILTER (before > 0 AND now > before) AS increasing_users,
       count(*) FILTER (now = before) AS flat_users,
       count(*) FILTER (now > 0 AND now < before) AS decreasing_users,
       count(*) FILTER (now = 0) AS lapsed_users
FROM log_end, compared JOIN pair_counts USING (user_id, feature)
WHERE monday <= last_week GROUP BY ALL
