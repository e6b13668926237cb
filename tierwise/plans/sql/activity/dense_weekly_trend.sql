WITH spine AS (
    SELECT user_id, feature, min(week_start) AS first_week,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS monday
    FROM uses GROUP BY user_id, feature
),
weeks AS (
    SELECT user_id, feature, first_week, monday,
           count(*) FILTER (week_start = monday) AS uses_this_week,
           count(*) FILTER (week_start <= monday) AS cumulative_uses,
           count(*) FILTER (week_start = monday - 14) AS earlier_week_uses,
           count(*) FILTER (week_start = monday - 7) AS prev_week_uses,
           count(*) FILTER (week_start = monday + 7) AS next_week_uses
    FROM spine JOIN uses USING (user_id, feature) GROUP BY ALL
)
SELECT user_id, feature, monday AS week_start, uses_this_week, cumulative_uses, prev_week_uses,
       next_week_uses, uses_this_week - prev_week_uses AS wow_delta,
       if(monday = first_week, 'new', ['decreasing', 'flat', 'increasing'][sign(wow_delta) + 2])
           AS usage_trend,
       (wow_delta > 0 AND prev_week_uses > earlier_week_uses)::BIGINT AS two_week_growth_streak
FROM weeks
