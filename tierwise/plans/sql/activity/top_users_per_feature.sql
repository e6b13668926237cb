SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY -total_uses, user_id) AS place,
       user_id, total_uses,
       round(1000 * total_uses / sum(total_uses) OVER (PARTITION BY feature)) / 10 AS share_pct
FROM pair_counts QUALIFY place <= 10
