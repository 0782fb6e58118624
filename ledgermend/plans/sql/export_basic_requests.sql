WITH selection AS (
  SELECT * FROM payment
  WHERE payment_status_cd = 'Posting_Error' AND billing_application_cd = 'ENS'
    AND payment_create_dt >= TIMESTAMP '2025-02-01'
), prepared AS (
  SELECT *, card_type_cd AS card_type, email_adrs AS customer_email FROM ({{numbered_payments}})
)
{{request_fields}}
