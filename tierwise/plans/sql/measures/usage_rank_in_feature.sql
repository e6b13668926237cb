SELECT user_id, feature, total_uses, count(*) AS usage_rank_in_feature
FROM pair_counts
JOIN (SELECT DISTINCT feature, total_uses AS level FROM pair_counts) USING (feature)
WHERE level >= total_uses GROUP BY ALL
