SELECT coalesce(user_type, 'unknown') AS user_type, count(*) AS accounts FROM accounts GROUP BY 1
