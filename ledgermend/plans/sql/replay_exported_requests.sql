SELECT request_id, payment_id, {{rehearsal_status}} AS status_code,
  {{rehearsal_body}} AS response_body
FROM ({{export_basic_requests}})
