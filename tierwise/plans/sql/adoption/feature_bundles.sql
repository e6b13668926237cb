WITH RECURSIVE adopted AS (SELECT user_id, feature FROM pair_counts WHERE total_uses >= 3),
adopters AS (SELECT count(DISTINCT user_id) AS n FROM adopted),
subsets (user_id, bundle) AS (
    SELECT user_id, [feature] FROM adopted
    UNION ALL
    SELECT user_id, list_append(bundle, feature)
    FROM subsets JOIN adopted USING (user_id) WHERE feature > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, feature) >= 2
)
SELECT bundle, len(bundle) AS bundle_size, count(*) AS user_count, count(*) / n AS support
FROM subsets, adopters WHERE len(bundle) >= 2
GROUP BY bundle, n HAVING 500 * count(*) >= n
