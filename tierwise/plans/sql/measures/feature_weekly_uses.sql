SELECT feature, week_start, count(*) AS uses_this_week FROM uses GROUP BY ALL
