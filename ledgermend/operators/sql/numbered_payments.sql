-- The rows of `selection` that have an amount, with their position and request id.
SELECT *,
  row_number() OVER (ORDER BY
    payment_id, source_application_cd NULLS FIRST, input_channel_cd NULLS FIRST,
    masked_payment_accnt_no NULLS FIRST, card_type_cd NULLS FIRST, email_adrs NULLS FIRST,
    payment_amt, payment_method_cd NULLS FIRST, payment_type_cd NULLS FIRST,
    created_application_cd NULLS FIRST, customer_type_cd NULLS FIRST,
    payment_schedule_cd NULLS FIRST, order_no NULLS FIRST, business_nm NULLS FIRST,
    first_nm NULLS FIRST, last_nm NULLS FIRST, billing_application_cd NULLS FIRST,
    billing_application_accnt_id NULLS FIRST, vendor_payment_id NULLS FIRST,
    payer_first_nm NULLS FIRST, payer_last_nm NULLS FIRST, convenience_fee_amt NULLS FIRST,
    check_no NULLS FIRST) - 1 AS place,
  (134255678 + place)::VARCHAR AS request_id
FROM selection
WHERE payment_amt IS NOT NULL
