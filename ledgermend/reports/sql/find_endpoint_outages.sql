WITH calls AS (
  SELECT DISTINCT *, status_code IS NULL OR status_code BETWEEN 500 AND 599 AS is_down
  FROM post_response
), stretches AS (
  SELECT *, count_if(NOT is_down) OVER w AS stretch, lead(sent_at) OVER w AS next_sent_at
  FROM calls WINDOW w AS (ORDER BY sent_at, response_id)
)
SELECT first(response_id ORDER BY sent_at, response_id) AS first_response_id,
  min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS calls,
  count(*) - count(status_code) AS transport_errors, count(DISTINCT run_id) AS runs,
  last(next_sent_at ORDER BY sent_at, response_id) AS recovered_at
FROM stretches WHERE is_down GROUP BY stretch HAVING count(*) >= 5
