WITH taken AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_use_time, feature) AS turn
    FROM pair_counts
)
SELECT a.feature AS from_feature, b.feature AS to_feature, count(*) AS user_count,
       round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY a.feature)) / 10 AS share_pct,
       median(b.first_use_date - a.first_use_date) AS median_days
FROM taken a JOIN taken b ON a.user_id = b.user_id AND b.turn = a.turn + 1
GROUP BY a.feature, b.feature
