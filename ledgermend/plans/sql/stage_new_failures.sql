WITH selection AS (
  SELECT * FROM ({{eligible_payments}})
  WHERE payment_id NOT IN (SELECT payment_id FROM request_manifest)
), start AS (
  SELECT greatest(134255678, max(request_id::BIGINT) + 1) AS first_id
  FROM request_manifest WHERE regexp_full_match(request_id, '[0-9]{1,18}')
)
SELECT (place + (SELECT first_id FROM start))::VARCHAR AS request_id, payment_id,
  vendor_payment_id, payment_amt
FROM ({{numbered_payments}})
