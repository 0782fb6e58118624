WITH gaps AS (
  SELECT *, coalesce(sent_at > lag(sent_at) OVER (PARTITION BY run_id ORDER BY sent_at)
    + INTERVAL 30 MINUTE, false) AS follows_gap
  FROM ({{timely_calls}})
), sessions AS (
  SELECT *, count_if(follows_gap) OVER (PARTITION BY run_id ORDER BY sent_at) AS session_no
  FROM gaps
)
SELECT run_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS calls,
  count(*) FILTER (status_code BETWEEN 200 AND 299) AS posted,
  count(*) - count(status_code) AS transport_errors
FROM sessions GROUP BY run_id, session_no
