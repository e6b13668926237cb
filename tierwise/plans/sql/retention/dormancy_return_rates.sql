WITH lapses AS (
    SELECT feature, idle_days,
           bool_or(o.event_date - d.event_date BETWEEN idle_days + 1 AND idle_days + 30) AS back
    FROM log_end, (VALUES (7::BIGINT), (14), (21), (30)) thresholds (idle_days),
         pair_days d JOIN pair_days o USING (user_id, feature)
    WHERE as_of - d.event_date >= idle_days + 30
    GROUP BY user_id, feature, d.event_date, idle_days
    HAVING NOT bool_or(o.event_date - d.event_date BETWEEN 1 AND idle_days)
)
SELECT feature, idle_days, count(*) AS lapses, count(*) FILTER (back) AS returned,
       round(avg(if(back, 1000, 0))) / 10 AS return_pct
FROM lapses GROUP BY ALL
