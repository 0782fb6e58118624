WITH staged AS (
  SELECT *, doc -> '$.requestInfo.paymentInfo' AS info
  FROM ({{valid_lines}}) JOIN (SELECT DISTINCT * FROM request_manifest) USING (run_id, request_id)
), failed AS (
  SELECT * FROM payment WHERE payment_status_cd = 'Posting_Error'
), agreeing AS (
  SELECT DISTINCT file_name, byte_offset, true AS agrees
  FROM staged JOIN failed USING (payment_id)
  WHERE (numbers['paymentAmount'] = payment_amt::DOUBLE
      OR (payment_amt IS NULL AND (info ->> 'paymentAmount') IS NULL))
    AND (strings['maskedAccountNumber'] = masked_payment_accnt_no
      OR (masked_payment_accnt_no IS NULL AND (info ->> 'maskedAccountNumber') IS NULL))
    AND (strings['billingAccountNumber'] = billing_application_accnt_id
      OR (billing_application_accnt_id IS NULL AND (info ->> 'billingAccountNumber') IS NULL))
    AND (strings['vendorPaymentId'] = vendor_payment_id
      OR (vendor_payment_id IS NULL AND (info ->> 'vendorPaymentId') IS NULL))
)
SELECT file_name, byte_offset, payment_id,
  CASE WHEN payment_id NOT IN (SELECT payment_id FROM payment) THEN 'no_payment'
       WHEN payment_id NOT IN (SELECT payment_id FROM failed) THEN 'not_failed'
       WHEN agrees THEN 'current' ELSE 'changed' END AS verdict
FROM staged LEFT JOIN agreeing USING (file_name, byte_offset)
