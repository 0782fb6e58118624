WITH selection AS ({{eligible_payments}}),
answered AS (SELECT *, {{rehearsal_status}} AS status_code FROM ({{numbered_payments}}))
SELECT request_id, payment_id, payment_amt, status_code, {{rehearsal_body}} AS response_body,
  CASE WHEN bool_or(status_code = 200) OVER (PARTITION BY payment_id) THEN 'Settlement_Completed'
       ELSE 'Posting_Error' END AS new_status
FROM answered
