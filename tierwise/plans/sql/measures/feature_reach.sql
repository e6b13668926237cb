SELECT feature, count(*) AS total_ever_used FROM pair_counts GROUP BY feature
