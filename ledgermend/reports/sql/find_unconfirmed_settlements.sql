WITH settled AS (
  SELECT payment_id, max(payment_amt) AS payment_amt, max(run_id) AS last_script_run_id
  FROM payment JOIN ({{script_statements}}) USING (payment_id)
  WHERE payment_status_cd = 'Settlement_Completed'
    AND payment_id IN (SELECT payment_id FROM request_manifest)
  GROUP BY payment_id
)
SELECT payment_id, last_script_run_id, count(response_id) AS responses,
  last(status_code ORDER BY sent_at, response_id) AS last_status_code, payment_amt
FROM settled LEFT JOIN ({{linked_calls}}) USING (payment_id)
GROUP BY ALL HAVING count(*) FILTER (status_code BETWEEN 200 AND 299) = 0
