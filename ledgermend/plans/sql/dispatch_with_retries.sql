WITH due AS (
  SELECT run_id, request_id, last(status_code ORDER BY sent_at, response_id) AS last_status
  FROM post_response WHERE regexp_full_match(request_id, '[0-9]{1,18}')
  GROUP BY ALL
  HAVING count(*) FILTER (status_code BETWEEN 200 AND 299) = 0
), tries AS (
  SELECT run_id, request_id, unnest([1, 2, 3]) AS attempt FROM due
  WHERE last_status IS NULL OR last_status = 429 OR last_status BETWEEN 500 AND 599
), replies AS (
  SELECT *, request_id::BIGINT // attempt % 10 AS digit FROM tries
)
SELECT run_id, request_id, attempt AS attempts,
  CASE digit WHEN 0 THEN NULL WHEN 1 THEN 500 WHEN 2 THEN 400 ELSE 200 END AS status_code,
  CASE status_code WHEN 200 THEN 'posted' WHEN 400 THEN 'rejected' ELSE 'exhausted' END AS outcome
FROM replies
WHERE digit > 1 OR attempt = 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, request_id)
