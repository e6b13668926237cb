SELECT user_id, feature, unnest(times) AS event_time, generate_subscripts(times, 1) AS use_number
FROM (SELECT user_id, feature, list_sort(list(event_time)) AS times FROM uses GROUP BY ALL)
