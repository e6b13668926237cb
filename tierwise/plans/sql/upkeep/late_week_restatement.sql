SELECT feature, week_start, count(*) FILTER (NOT from_batch) AS uses_before, count(*) AS uses_after,
       count(DISTINCT user_id) FILTER (NOT from_batch) AS users_before,
       count(DISTINCT user_id) AS users_after
FROM all_uses, log_end WHERE week_start <= last_week
GROUP BY feature, week_start HAVING bool_or(from_batch)
