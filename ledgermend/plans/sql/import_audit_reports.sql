WITH labelled AS (
  SELECT *, count_if(line_text = 'Request:')
    OVER (PARTITION BY file_name ORDER BY byte_offset)::BIGINT AS block_no
  FROM audit_report_line WHERE line_text <> ''
), blocks AS (
  SELECT file_name, block_no, list(line_text ORDER BY byte_offset) AS lines
  FROM labelled WHERE block_no > 0 GROUP BY ALL
), parts AS (
  SELECT *, list_position(lines, 'Response:') AS middle,
    array_to_string(lines[2:middle - 1], chr(10)) AS request_text,
    substr(array_to_string(lines[middle + 2:-2], chr(10)), 16) AS body_source
  FROM blocks
), with_request AS (
  SELECT * EXCLUDE (json_source), {{strict_json}} AS doc
  FROM (SELECT *, request_text AS json_source FROM parts)
), with_body AS (
  SELECT *, {{strict_json}} AS body FROM (SELECT *, body_source AS json_source FROM with_request)
), whole AS (
  SELECT file_name, block_no, {{request_id}} AS request_id,
    CASE WHEN json_type(doc, '$.requestInfo.paymentInfo.vendorPaymentId') = 'VARCHAR'
         THEN doc ->> '$.requestInfo.paymentInfo.vendorPaymentId' END AS vendor_payment_id,
    TRY_CAST(lines[middle + 1][14:] AS INTEGER) AS status_code,
    CASE WHEN json_type(body) = 'VARCHAR' THEN body ->> '$' END AS body_text,
    request_text AS request_json, body_source AS body_json
  FROM with_body
  WHERE json_type(doc) = 'OBJECT' AND body IS NOT NULL
    AND regexp_full_match(lines[middle + 1], 'Status Code: ([0-9]{3}|None)')
    AND starts_with(lines[middle + 2], 'Response Body: ') AND lines[-1] = repeat('-', 50)
)
SELECT file_name, block_no, request_json IS NOT NULL AS complete,
  whole.* EXCLUDE (file_name, block_no)
FROM blocks LEFT JOIN whole USING (file_name, block_no)
