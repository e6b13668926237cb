WITH starts AS (
    SELECT user_id, feature, week_start AS first_week FROM numbered_weeks
    EXCEPT SELECT user_id, feature, week_start + 7 FROM numbered_weeks
),
ends AS (
    SELECT user_id, feature, week_start AS final_week FROM numbered_weeks
    EXCEPT SELECT user_id, feature, week_start - 7 FROM numbered_weeks
),
streaks AS (
    SELECT user_id, feature, first_week,
           min(final_week - first_week) FILTER (final_week >= first_week) // 7 + 1 AS weeks,
           min(first_week - final_week) FILTER (final_week < first_week) // 7 - 1 AS idle
    FROM starts JOIN ends USING (user_id, feature) GROUP BY ALL
)
SELECT user_id, feature, sum(weeks)::BIGINT AS active_weeks, count(*) AS streak_count,
       max(weeks) AS longest_streak_weeks,
       first(first_week ORDER BY weeks DESC, first_week) AS longest_streak_start,
       coalesce(max(idle), 0) AS longest_break_weeks
FROM streaks GROUP BY ALL
