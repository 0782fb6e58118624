-- Each e-mail value that looks encrypted, with the stand-in's answer; null if it has none.
WITH decodings AS (
  SELECT email_adrs,
    CASE WHEN length(email_adrs) % 2 = 0 THEN try(decode(unhex(email_adrs))) END AS as_hex,
    try(decode(from_base64(email_adrs))) AS as_base64
  FROM ({{classify_encoded_emails}})
  WHERE looks_encrypted
)
SELECT email_adrs,
  CASE WHEN contains(as_hex, '@') THEN as_hex WHEN contains(as_base64, '@') THEN as_base64 END
    AS answer
FROM decodings
