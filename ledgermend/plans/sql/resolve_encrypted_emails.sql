SELECT payment_id, email_adrs, coalesce(answer, email_adrs) AS customer_email,
  CASE WHEN answer IS NOT NULL THEN 'resolved'
       WHEN asked.email_adrs IS NOT NULL THEN 'unresolved' ELSE 'plain' END AS resolution
FROM payment LEFT JOIN ({{rehearsal_decryptions}}) asked USING (email_adrs)
