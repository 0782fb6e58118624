SELECT payment_id, count(*) AS responses,
  CASE WHEN bool_or(status_code BETWEEN 200 AND 299) THEN 'Settlement_Completed'
       ELSE 'Posting_Error' END AS new_status,
  min(sent_at) FILTER (status_code BETWEEN 200 AND 299) AS settled_at,
  last(status_code ORDER BY sent_at, response_id) AS last_status_code
FROM ({{linked_calls}}) GROUP BY payment_id
