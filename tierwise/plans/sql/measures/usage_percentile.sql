WITH levels AS (SELECT feature, total_uses AS level, count(*) AS n FROM pair_counts GROUP BY ALL)
SELECT user_id, feature, total_uses,
       round(1000 * sum(if(level < total_uses, n, 0)) / greatest(sum(n) - 1, 1)) / 10
           AS usage_percentile
FROM pair_counts JOIN levels USING (feature) GROUP BY ALL
