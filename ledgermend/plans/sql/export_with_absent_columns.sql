WITH prepared AS (
  SELECT payment_id, source_application_cd, first_nm, billing_application_accnt_id,
    vendor_payment_id,
    (134255677 + row_number() OVER (ORDER BY payment_id, source_application_cd NULLS FIRST,
      first_nm NULLS FIRST, billing_application_accnt_id NULLS FIRST,
      vendor_payment_id NULLS FIRST))::VARCHAR AS request_id,
    NULL::VARCHAR AS customer_email, NULL::VARCHAR AS business_nm, 0 AS payment_amt,
    'ENS' AS billing_application_cd, '' AS input_channel_cd, '' AS masked_payment_accnt_no,
    '' AS card_type, '' AS convenience_fee_amt, '' AS payment_method_cd, '' AS payment_type_cd,
    '' AS created_application_cd, '' AS customer_type_cd, '' AS payment_schedule_cd,
    '' AS order_no, '' AS last_nm, '' AS check_no, '' AS payer_first_nm, '' AS payer_last_nm
  FROM payment
  WHERE payment_status_cd = 'Posting_Error'
)
{{request_fields}}
