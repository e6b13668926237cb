SELECT source_name, file_name, line_no, reason, line_text FROM csv_records WHERE reason IS NOT NULL
