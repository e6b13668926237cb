WITH deliveries AS (
    SELECT batch_id, min(exported_at) AS exported_at, count(*) AS delivered_rows,
           delivered_rows - count(DISTINCT row_no) AS resent_rows,
           greatest(max(row_no), 0) - count(DISTINCT row_no) FILTER (row_no >= 1) AS missing_rows
    FROM event_batches GROUP BY batch_id
)
SELECT d.*, count(event_date) AS total_uses,
       delivered_rows - resent_rows - count(event_date) AS unusable_rows,
       count(*) FILTER (exported_at::DATE - event_date > 1) AS late_uses,
       max(exported_at::DATE - event_date) AS max_delay_days
FROM deliveries d LEFT JOIN delivered_uses USING (batch_id)
GROUP BY d.batch_id, exported_at, delivered_rows, resent_rows, missing_rows
