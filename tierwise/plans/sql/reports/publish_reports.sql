WITH totals AS (
    SELECT count(*) AS uses, count(DISTINCT (user_id, feature)) AS pairs,
           count(DISTINCT (user_id, feature, week_start)) AS weeks,
           count(DISTINCT (user_id, feature, event_date)) AS days,
           count(DISTINCT feature) AS features
    FROM uses
)
SELECT report, row_count, control_total
FROM totals t, (VALUES ('first_use_summary', t.pairs, t.uses),
                       ('weekly_usage', t.weeks, t.uses),
                       ('weekly_trend', t.weeks, t.uses),
                       ('daily_rolling_usage', t.days, t.uses),
                       ('tier_classification', t.pairs, t.uses),
                       ('adoption_funnel', t.features, t.pairs)
               ) reports (report, row_count, control_total)
