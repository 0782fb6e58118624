SELECT DISTINCT *, staged_at + INTERVAL 4 HOUR AS due_at
FROM request_manifest m
WHERE NOT EXISTS (
  SELECT 1 FROM post_response r
  WHERE r.run_id = m.run_id AND r.request_id = m.request_id
    AND logged_at BETWEEN staged_at AND staged_at + INTERVAL 4 HOUR
)
