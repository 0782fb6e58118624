WITH amounts AS (SELECT payment_id, max(payment_amt) AS amount FROM payment GROUP BY payment_id)
SELECT payment_id, count(*) AS postings, count(DISTINCT run_id) AS runs,
  min(sent_at) AS first_posted_at, max(sent_at) AS last_posted_at,
  (sum(amount) - max(amount))::DECIMAL(28, 2) AS excess_amount
FROM ({{linked_calls}}) LEFT JOIN amounts USING (payment_id)
WHERE status_code BETWEEN 200 AND 299
GROUP BY payment_id HAVING count(*) > 1
