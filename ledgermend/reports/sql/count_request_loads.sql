SELECT file_name, count(*) AS total_lines,
  count(*) FILTER (line_class = 'valid') AS valid_lines,
  count(*) FILTER (line_class = 'blank') AS blank_lines,
  count(*) FILTER (line_class = 'malformed') AS malformed_lines,
  count(*) FILTER (line_class = 'bad_shape') AS bad_shape_lines,
  min(line_no) FILTER (line_class IN ('malformed', 'bad_shape')) AS first_bad_line,
  valid_lines > 0 AS sendable
FROM ({{classified_lines}}) GROUP BY file_name
