-- The selection of a full run.
SELECT DISTINCT p.* EXCLUDE (payment_create_dt, payment_status_cd)
FROM payment p JOIN payment_process_rule_ref r USING (source_application_cd, input_channel_cd)
WHERE rule_nm = 'VendorForPayment'
  AND payment_status_cd = 'Posting_Error'
  AND billing_application_cd = 'ENS'
  AND payment_create_dt >= TIMESTAMP '2025-02-01'
  AND vendor_payment_id IS NOT NULL
