SELECT file_name, count(*) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       min(event_time) FILTER (reason IS NULL) AS first_event_time,
       max(event_time) FILTER (reason IS NULL) AS last_event_time
FROM csv_records WHERE source_name = 'events' GROUP BY file_name
