WITH compared AS (
    SELECT user_id, feature, d.event_date, d.daily_uses,
           d.day_number - o.day_number AS back, o.daily_uses AS other
    FROM pair_days d JOIN pair_days o USING (user_id, feature)
)
SELECT user_id, feature, event_date, daily_uses,
       round(avg(100 * other) FILTER (back BETWEEN 0 AND 6)) / 100 AS rolling_7day_avg,
       round(avg(100 * other) FILTER (back BETWEEN 0 AND 2)) / 100 AS rolling_3day_avg,
       round(avg(100 * other) FILTER (back BETWEEN 0 AND 13)) / 100 AS rolling_14day_avg,
       sum(other) FILTER (back >= 0)::BIGINT AS cumulative_uses,
       (sum(daily_uses - other) FILTER (back BETWEEN 0 AND 6) >= 0)::BIGINT AS above_rolling_avg,
       1 + count(*) FILTER (other > daily_uses) AS daily_use_rank
FROM compared GROUP BY ALL
