SELECT payment_id, payment_amt,
  CASE WHEN billing_application_cd IS DISTINCT FROM 'ENS' THEN 'other_billing'
       WHEN payment_create_dt IS NULL OR payment_create_dt < TIMESTAMP '2025-02-01' THEN 'too_old'
       WHEN vendor_payment_id IS NULL THEN 'no_vendor_id'
       WHEN rule_nm IS NULL THEN 'no_rule'
       WHEN payment_amt IS NULL THEN 'no_amount' ELSE 'eligible' END AS reason,
  reason NOT IN ('other_billing', 'too_old') AND payment_amt IS NOT NULL AS in_basic_export
FROM (SELECT DISTINCT * FROM payment WHERE payment_status_cd = 'Posting_Error')
  LEFT JOIN (SELECT DISTINCT * FROM payment_process_rule_ref WHERE rule_nm = 'VendorForPayment')
  USING (source_application_cd, input_channel_cd)
