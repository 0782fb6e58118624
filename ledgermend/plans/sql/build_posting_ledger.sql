WITH logged AS (
  SELECT *, {{strict_json}} AS doc
  FROM (SELECT DISTINCT *, request AS json_source FROM post_response)
), first_lines AS (
  SELECT file_name, run_id,
    row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS block_no
  FROM audit_report_line WHERE line_text = 'Request:'
), calls AS (
  SELECT true AS is_logged, run_id, request_id, status_code,
    CASE WHEN json_type(doc, '$.requestInfo.paymentInfo.vendorPaymentId') = 'VARCHAR'
         THEN nullif(doc ->> '$.requestInfo.paymentInfo.vendorPaymentId', '') END AS vendor_id
  FROM logged
  UNION ALL
  SELECT DISTINCT false, run_id, request_id, status_code, nullif(vendor_payment_id, '')
  FROM ({{import_audit_reports}}) JOIN first_lines USING (file_name, block_no)
  WHERE complete AND run_id NOT IN (SELECT run_id FROM post_response)
), owners AS (
  SELECT vendor_payment_id AS vendor_id, min(payment_id) AS owner_id
  FROM payment GROUP BY ALL HAVING count(DISTINCT payment_id) = 1
), linked AS (
  SELECT coalesce(payment_id, owner_id) AS payment_id, is_logged, run_id,
    coalesce(status_code BETWEEN 200 AND 299, false) AS is_posted
  FROM calls
  LEFT JOIN (SELECT DISTINCT * FROM request_manifest) USING (run_id, request_id)
  LEFT JOIN owners USING (vendor_id)
)
SELECT payment_id,
  count(*) FILTER (is_logged) AS logged_calls,
  count(*) FILTER (NOT is_logged) AS reported_calls,
  count(*) FILTER (is_posted) AS postings,
  min(run_id) FILTER (is_posted) AS first_posted_run_id,
  bool_or(is_posted) AND payment_id IN (
    SELECT payment_id FROM payment WHERE payment_status_cd = 'Posting_Error') AS needs_settling
FROM linked WHERE payment_id IS NOT NULL GROUP BY payment_id
