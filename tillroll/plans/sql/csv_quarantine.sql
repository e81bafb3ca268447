-- uses: csv_lines
SELECT record_id, file_name, line_text, reason FROM csv_lines WHERE NOT skipped AND reason IS NOT NULL
