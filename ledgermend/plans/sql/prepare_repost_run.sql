WITH selection AS ({{eligible_payments}}),
prepared AS (
  SELECT *, coalesce(upper(replace(card_type_cd, 'ß', 'ss')), '') AS card_type,
    coalesce(answer, email_adrs) AS customer_email
  FROM ({{numbered_payments}}) LEFT JOIN ({{rehearsal_decryptions}}) USING (email_adrs)
)
{{request_fields}}
