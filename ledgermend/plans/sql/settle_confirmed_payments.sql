WITH confirmed AS (
  SELECT DISTINCT payment_id, 'Settlement_Completed' AS settled
  FROM ({{linked_calls}}) WHERE status_code BETWEEN 200 AND 299
)
SELECT payment_id, payment_status_cd AS old_status, coalesce(settled, old_status) AS new_status,
  old_status IS DISTINCT FROM new_status AS changed
FROM payment LEFT JOIN confirmed USING (payment_id)
