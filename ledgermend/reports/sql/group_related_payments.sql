WITH RECURSIVE links AS (
  SELECT a.payment_id AS here, b.payment_id AS there
  FROM payment a JOIN payment b USING (vendor_payment_id) WHERE vendor_payment_id <> ''
  UNION
  SELECT a.payment_id, b.payment_id
  FROM payment a JOIN payment b USING (billing_application_accnt_id, order_no)
  WHERE billing_application_accnt_id <> '' AND order_no <> ''
), reach(payment_id, member) AS (
  SELECT here, there FROM links
  UNION
  SELECT payment_id, there FROM reach JOIN links ON member = here
)
SELECT payment_id, min(member) AS group_id, count(*) AS group_size,
  bool_or(member IN (SELECT payment_id FROM payment
                     WHERE payment_status_cd = 'Settlement_Completed')) AS group_has_settled
FROM reach GROUP BY payment_id HAVING count(*) > 1
