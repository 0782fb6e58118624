SELECT later.payment_id, count(DISTINCT earlier.payment_id) AS earlier_payments,
  min(earlier.payment_id) AS lowest_earlier_id
FROM payment later
  JOIN payment earlier USING (billing_application_accnt_id, masked_payment_accnt_no, payment_amt)
WHERE later.payment_id <> earlier.payment_id
  AND earlier.payment_create_dt >= later.payment_create_dt - INTERVAL 600 SECOND
  AND (earlier.payment_create_dt, earlier.payment_id) < (later.payment_create_dt, later.payment_id)
GROUP BY later.payment_id
