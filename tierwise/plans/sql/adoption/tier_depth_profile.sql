WITH features AS (SELECT feature, count(*) AS users, sum(total_uses) AS n FROM pairs GROUP BY ALL)
SELECT feature, adoption_tier, count(*) AS user_count, sum(p.total_uses)::BIGINT AS total_uses,
       round(1000 * count(*) / max(users)) / 10 AS user_pct,
       round(1000 * sum(p.total_uses) / max(n)) / 10 AS use_pct,
       median(p.total_uses) AS median_uses, max(p.total_uses) AS max_uses
FROM pairs p JOIN features USING (feature) GROUP BY ALL
