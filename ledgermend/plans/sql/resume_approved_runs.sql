WITH staged AS (
  SELECT DISTINCT run_id, request_id, payment_id
  FROM request_manifest JOIN repost_run USING (run_id)
    JOIN ({{valid_lines}}) USING (run_id, request_id)
  WHERE {{is_approved}}
), answered AS (
  SELECT run_id, request_id, last(status_code ORDER BY sent_at, response_id) AS logged_status
  FROM post_response GROUP BY ALL
)
SELECT run_id, request_id, payment_id, answered.run_id IS NULL AS sent_now,
  CASE WHEN sent_now THEN {{rehearsal_status}} ELSE logged_status END AS status_code
FROM staged LEFT JOIN answered USING (run_id, request_id)
