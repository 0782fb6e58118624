SELECT file_name, line_no, line_class, request_id FROM ({{classified_lines}})
