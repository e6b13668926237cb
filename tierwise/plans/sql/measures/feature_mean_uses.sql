SELECT feature, count(*) / count(DISTINCT user_id) AS mean_uses FROM uses GROUP BY feature
