WITH spine AS (
    SELECT feature, unnest(generate_series(min(event_date), as_of, INTERVAL 1 DAY))::DATE AS today
    FROM uses, log_end GROUP BY feature, as_of
)
SELECT feature, today AS event_date,
       count(DISTINCT user_id) FILTER (d.event_date = today) AS active_1d,
       count(DISTINCT user_id) FILTER (today - d.event_date BETWEEN 0 AND 6) AS active_7d,
       count(DISTINCT user_id) FILTER (today - d.event_date BETWEEN 0 AND 29) AS active_30d,
       round(1000 * active_1d / nullif(active_30d, 0)) / 10 AS stickiness_pct
FROM spine JOIN pair_days d USING (feature)
GROUP BY feature, today
