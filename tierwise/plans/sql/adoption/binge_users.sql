SELECT DISTINCT ON (user_id, feature) user_id, feature, total_uses, active_days, active_weeks,
       event_date AS peak_date, daily_uses AS peak_day_uses,
       round(1000 * daily_uses / total_uses) / 10 AS peak_day_pct
FROM pair_counts JOIN pair_days USING (user_id, feature)
WHERE total_uses >= 25 AND active_weeks < 5
ORDER BY daily_uses DESC, event_date
