WITH stamped AS (SELECT *, doc ->> '$.headerInfo.sendTimeStamp' AS stamp FROM ({{valid_lines}}))
SELECT file_name, byte_offset, run_id, request_id,
  CASE WHEN regexp_full_match(stamp,
      '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?[+-]([01]\d|2[0-3]):[0-5]\d')
    THEN timezone('UTC', TRY_CAST(stamp AS TIMESTAMPTZ)) END AS send_time,
  strings['billingAccountNumber'] AS billing_account_number,
  strings['vendorPaymentId'] AS vendor_payment_id,
  numbers['paymentAmount'] AS payment_amount,
  numbers['convenienceFeeAmount'] AS fee_amount,
  CASE WHEN request_id IS NULL OR request_id = 'unknown' THEN 'no_id'
       WHEN send_time IS NULL THEN 'no_time'
       WHEN payment_amount IS NULL THEN 'no_amount'
       WHEN coalesce(billing_account_number, '') = '' THEN 'no_account' END AS problem
FROM stamped
