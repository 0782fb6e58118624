SELECT DISTINCT run_id, request_id, {{rehearsal_status}} AS status_code,
  {{rehearsal_body}} AS response_body
FROM ({{valid_lines}}) WHERE request_id <> 'unknown'
