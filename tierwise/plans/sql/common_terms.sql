-- The terms that all statements share. A statement rounds by scaling first, as in
-- round(1000 * part / whole) / 10, because a tie is then exact in floating point.
WITH
tier_bands (min_uses, max_uses, min_weeks, max_weeks, adoption_tier, tier_rank) AS (
    VALUES (1, 2, 1, 1e18, 'first_use', 1::BIGINT),
           (3, 9, 1, 1e18, 'occasional', 2),
           (10, 24, 1, 2, 'occasional', 2),
           (10, 24, 3, 1e18, 'regular', 3),
           (25, 1e18, 1, 4, 'occasional', 2),
           (25, 1e18, 5, 1e18, 'power_user', 4)
),
all_rows AS (
    SELECT user_id, feature, event_time AS time_text, false AS from_batch, event_type,
           NULL AS batch_id, NULL AS row_no, NULL AS export_date
    FROM feature_events
    UNION ALL
    SELECT DISTINCT ON (batch_id, row_no) user_id, feature, event_time, true, event_type,
           batch_id, row_no, exported_at::DATE
    FROM event_batches
),
delivered_uses AS (
    SELECT * EXCLUDE (time_text),
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS event_time,
           event_time::DATE AS event_date,
           date_trunc('week', event_time)::DATE AS week_start
    FROM all_rows
    WHERE user_id IS NOT NULL AND feature IS NOT NULL
      AND strftime(event_time, '%Y-%m-%d %H:%M:%S') = time_text AND year(event_time) > 0
),
all_uses AS (SELECT * EXCLUDE (event_type, batch_id, row_no, export_date) FROM delivered_uses),
uses AS (SELECT * EXCLUDE (from_batch) FROM all_uses WHERE NOT from_batch),
log_end AS (SELECT max(event_date) AS as_of, max(week_start) AS last_week FROM uses),
accounts AS (
    SELECT DISTINCT ON (user_id) user_id, user_type,
           CASE WHEN u.signup_date SIMILAR TO '\d{4}-\d\d-\d\d' AND u.signup_date >= '0001'
                THEN try_cast(u.signup_date AS DATE) END AS signup_date
    FROM app_users u
    WHERE user_id IS NOT NULL
    ORDER BY 3 NULLS LAST, 2 NULLS LAST
),
pair_days AS (
    SELECT user_id, feature, event_date, week_start, count(*) AS daily_uses,
           row_number() OVER (PARTITION BY user_id, feature ORDER BY event_date) AS day_number
    FROM uses GROUP BY user_id, feature, event_date, week_start
),
numbered_weeks AS (
    SELECT user_id, feature, week_start, count(*) AS uses_this_week, max(event_date) AS last_date,
           row_number() OVER (PARTITION BY user_id, feature ORDER BY week_start) AS week_number
    FROM uses GROUP BY user_id, feature, week_start
),
-- Each active week with its neighbours, found by comparing it with every week of its pair.
pair_weeks AS (
    SELECT w.*,
           sum(o.uses_this_week) FILTER (o.week_number <= w.week_number)::BIGINT AS cumulative_uses,
           max(if(o.week_number = w.week_number - 2, o.uses_this_week, 0)) AS earlier_week_uses,
           max(if(o.week_number = w.week_number - 1, o.uses_this_week, 0)) AS prev_week_uses,
           max(if(o.week_number = w.week_number + 1, o.uses_this_week, 0)) AS next_week_uses,
           count(*) - w.week_number + 1 AS recency_rank
    FROM numbered_weeks w JOIN numbered_weeks o USING (user_id, feature)
    GROUP BY w.user_id, w.feature, w.week_start, w.uses_this_week, w.last_date, w.week_number
),
week_trends AS (
    SELECT *, uses_this_week - prev_week_uses AS wow_delta,
           if(week_number = 1, 'new', ['decreasing', 'flat', 'increasing'][sign(wow_delta) + 2])
               AS usage_trend,
           (wow_delta > 0 AND prev_week_uses > earlier_week_uses)::BIGINT AS two_week_growth_streak
    FROM pair_weeks
),
pair_counts AS (
    SELECT user_id, feature, count(*) AS total_uses,
           count(DISTINCT event_date) AS active_days, count(DISTINCT week_start) AS active_weeks,
           min(event_date) AS first_use_date, max(event_date) AS last_use_date,
           min(event_time) AS first_use_time
    FROM uses GROUP BY ALL
),
pairs AS (
    SELECT p.*, adoption_tier, tier_rank, coalesce(user_type, 'unknown') AS user_type
    FROM pair_counts p
    JOIN tier_bands ON total_uses BETWEEN min_uses AND max_uses
                   AND active_weeks BETWEEN min_weeks AND max_weeks
    LEFT JOIN accounts USING (user_id)
),
days_so_far AS (
    SELECT user_id, feature, d.event_date, d.day_number,
           sum(o.daily_uses)::BIGINT AS cumulative_uses,
           count(DISTINCT o.week_start) AS active_weeks,
           max(d.event_date - o.event_date) AS days_since_first_use
    FROM pair_days d JOIN pair_days o USING (user_id, feature)
    WHERE o.event_date <= d.event_date
    GROUP BY ALL
),
day_tiers AS (
    SELECT d.*, adoption_tier, tier_rank
    FROM days_so_far d
    JOIN tier_bands ON cumulative_uses BETWEEN min_uses AND max_uses
                   AND active_weeks BETWEEN min_weeks AND max_weeks
),
tier_arrivals AS (
    SELECT user_id, feature, t.adoption_tier, min(days_since_first_use) AS days_since_first_use
    FROM day_tiers d JOIN tier_bands t ON t.tier_rank BETWEEN 2 AND d.tier_rank
    GROUP BY ALL
),
pair_months AS (
    SELECT user_id, feature,
           unnest(generate_series(
               date_trunc('month', first_use_date), as_of, INTERVAL 1 MONTH
           ))::DATE AS month_start
    FROM pair_counts, log_end
),
month_steps AS (
    SELECT m.feature, month_start, adoption_tier AS to_tier,
           lag(adoption_tier, 1, 'none')
               OVER (PARTITION BY m.user_id, m.feature ORDER BY month_start) AS from_tier
    FROM pair_months m ASOF JOIN day_tiers d
      ON m.user_id = d.user_id AND m.feature = d.feature AND last_day(month_start) >= d.event_date
),
csv_lines AS (
    SELECT 'events' AS source_name, 4 AS width, * FROM event_csv_lines
    WHERE line_text NOT IN ('', 'user_id,feature,event_type,event_time')
    UNION ALL
    SELECT 'users', 3, * FROM user_csv_lines
    WHERE line_text NOT IN ('', 'user_id,user_type,signup_date')
),
csv_tokens AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens
    FROM csv_lines
),
csv_fields AS (
    SELECT *, [nullif(if(t[1] = '"', replace(t[2:-2], '""', '"'), t), '') FOR t IN tokens] AS fields
    FROM csv_tokens
),
csv_records AS (
    SELECT *, try_strptime(fields[4], '%Y-%m-%d %H:%M:%S') AS event_time,
           CASE WHEN len(tokens) <> width OR array_to_string(tokens, ',') <> line_text
                    THEN 'malformed'
                WHEN fields[1] IS NULL THEN 'missing_user'
                WHEN source_name = 'users' THEN NULL
                WHEN fields[2] IS NULL THEN 'missing_feature'
                WHEN strftime(event_time, '%Y-%m-%d %H:%M:%S') = fields[4] AND year(event_time) > 0
                    THEN NULL
                ELSE 'bad_time' END AS reason
    FROM csv_fields
),
csv_events AS (
    SELECT fields[1] AS user_id, fields[2] AS feature, fields[3] AS event_type, event_time,
           event_time::DATE AS event_date
    FROM csv_records WHERE source_name = 'events' AND reason IS NULL
),
csv_users AS (
    SELECT DISTINCT ON (1) fields[1] AS user_id, fields[2] AS user_type,
           CASE WHEN fields[3] SIMILAR TO '\d{4}-\d\d-\d\d' AND fields[3] >= '0001'
                THEN try_cast(fields[3] AS DATE) END AS signup_date
    FROM csv_records WHERE source_name = 'users' AND reason IS NULL
    ORDER BY 3 NULLS LAST, 2 NULLS LAST
),
warehouse_uses AS (
    SELECT user_id, event_name AS feature, occurred_at AS event_time
    FROM warehouse_events
    WHERE event_type = 'engagement'
      AND user_id IS NOT NULL AND event_name IS NOT NULL AND occurred_at IS NOT NULL
),
warehouse_accounts AS (
    SELECT DISTINCT ON (user_id) user_id,
           if(bool_or(activated_at IS NULL), 'trial', NULL) AS user_type,
           created_at::DATE AS signup_date
    FROM warehouse_users WHERE user_id IS NOT NULL
    GROUP BY user_id, signup_date
    ORDER BY signup_date NULLS LAST
)
