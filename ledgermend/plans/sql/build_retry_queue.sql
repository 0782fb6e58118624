WITH unposted AS (
  SELECT payment_id, count(*) AS attempts, max(sent_at) AS last_sent_at,
    last(response_id ORDER BY sent_at, response_id) AS last_response_id,
    last(status_code ORDER BY sent_at, response_id) AS last_status_code
  FROM ({{linked_calls}})
  WHERE payment_id IN (SELECT payment_id FROM payment WHERE payment_status_cd = 'Posting_Error')
  GROUP BY payment_id
  HAVING count(*) FILTER (status_code BETWEEN 200 AND 299) = 0
)
SELECT payment_id, attempts, last_response_id, last_status_code,
  CASE WHEN last_status_code <> 429 AND last_status_code NOT BETWEEN 500 AND 599 THEN 'review'
       WHEN attempts >= 3 THEN 'give_up' ELSE 'retry' END AS action,
  CASE WHEN action = 'retry' THEN last_sent_at + to_hours((2 ** attempts)::BIGINT) END
    AS next_try_at
FROM unposted
