SELECT email_adrs,
  coalesce(regexp_full_match(email_adrs, '[A-Za-z0-9+/]+={0,2}') AND length(email_adrs) % 4 = 0,
    false) AS is_base64,
  coalesce(regexp_full_match(email_adrs, '[0-9a-fA-F]+'), false) AS is_hex,
  is_base64 OR is_hex AS looks_encrypted,
  count(*) AS payment_rows
FROM payment GROUP BY email_adrs
