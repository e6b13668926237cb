WITH levels AS (SELECT feature, total_uses, count(*) AS n FROM pair_counts GROUP BY ALL),
standing AS (
    SELECT feature, l.total_uses,
           1 + count(*) FILTER (o.total_uses > l.total_uses) AS usage_rank_in_feature,
           round(1000 * sum(if(o.total_uses < l.total_uses, o.n, 0))
                 / greatest(sum(o.n) - 1, 1)) / 10 AS usage_percentile
    FROM levels l JOIN levels o USING (feature) GROUP BY ALL
)
SELECT user_id, feature, total_uses, active_days, active_weeks, first_use_date, last_use_date,
       last_use_date - first_use_date AS engagement_span_days, adoption_tier,
       uses_this_week AS this_week_uses, prev_week_uses, wow_delta,
       if(usage_trend = 'new', 'new_this_week', usage_trend) AS usage_trend,
       usage_rank_in_feature, usage_percentile
FROM pairs JOIN week_trends USING (user_id, feature) JOIN standing USING (feature, total_uses)
WHERE recency_rank = 1
