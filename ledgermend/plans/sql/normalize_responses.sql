SELECT response_id, run_id, request_id, status_code,
  CASE WHEN status_code IS NULL THEN 'transport_error'
       WHEN status_code BETWEEN 200 AND 299 THEN 'posted'
       WHEN status_code BETWEEN 400 AND 499 THEN 'rejected'
       WHEN status_code BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS outcome,
  doc IS NOT NULL AS body_is_json,
  CASE WHEN json_type(doc, '$.result') = 'VARCHAR' THEN doc ->> '$.result' END AS result,
  CASE WHEN status_code IS NULL THEN regexp_replace(response_body, '^Request failed: ', '') END
    AS error_text
FROM ({{parsed_bodies}})
