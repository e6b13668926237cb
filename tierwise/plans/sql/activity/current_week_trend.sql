SELECT user_id, feature, total_uses, as_of - first_use_date AS days_since_first_use,
       adoption_tier AS current_tier,
       count(*) FILTER (week_start = last_week - 7) AS prev_week_uses,
       count(*) FILTER (week_start = last_week) AS this_week_uses,
       if(this_week_uses = total_uses, 'new',
          ['decreasing', 'flat', 'increasing'][sign(this_week_uses - prev_week_uses) + 2]) AS trend
FROM log_end, pairs JOIN uses USING (user_id, feature)
GROUP BY 1, 2, 3, 4, 5
