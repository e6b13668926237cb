SELECT feature, count(*) AS total_ever_used, count(*) FILTER (total_uses < 3) AS still_first_use,
       count(*) FILTER (active_days = 1) AS single_day_users,
       round(1000 * still_first_use / total_ever_used) / 10 AS still_first_use_pct,
       round(1000 * single_day_users / total_ever_used) / 10 AS single_day_pct
FROM pair_counts GROUP BY feature
