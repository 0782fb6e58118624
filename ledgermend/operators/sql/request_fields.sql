-- The requests that a rehearsal builds from the rows of `prepared`.
SELECT payment_id, request_id, '2025-06-30T23:30:00-04:00' AS send_time_stamp,
  source_application_cd AS src_application_cd, input_channel_cd,
  masked_payment_accnt_no AS masked_account_number, '' AS bank_account_type, card_type,
  customer_email, convenience_fee_amt AS convenience_fee_amount,
  payment_amt::DOUBLE AS payment_amount, '2025-06-30T00:00:00' AS payment_process_date,
  payment_method_cd, payment_type_cd, created_application_cd AS payment_submitted_by,
  customer_type_cd AS customer_type, payment_schedule_cd, order_no AS order_or_invoice_number,
  coalesce(business_nm, first_nm, '.') AS business_name, first_nm AS customer_first_name,
  last_nm AS customer_last_name, billing_application_cd,
  billing_application_accnt_id AS billing_account_number, vendor_payment_id,
  '192.0.2.1' AS initiation_ip_address, check_no AS check_id, payer_first_nm AS payer_first_name,
  payer_last_nm AS payer_last_name, 'USD' AS currency_cd
FROM prepared
