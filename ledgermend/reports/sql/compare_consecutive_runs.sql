WITH runs AS (
  SELECT run_id, started_at, list(DISTINCT payment_id) AS ids
  FROM repost_run JOIN request_manifest USING (run_id) GROUP BY ALL
), compared AS (
  SELECT run_id, ids, lag(run_id) OVER w AS previous_run_id, lag(ids, 1, []) OVER w AS previous_ids,
    flatten(coalesce(list(ids) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []))
      AS earlier_ids
  FROM runs WINDOW w AS (ORDER BY started_at, run_id)
)
SELECT run_id, previous_run_id, len(ids) AS payments,
  len(list_intersect(ids, previous_ids)) AS carried_over, payments - carried_over AS added,
  len(previous_ids) - carried_over AS dropped,
  payments - len(list_intersect(ids, earlier_ids)) AS first_time,
  (SELECT count(DISTINCT request_id) FROM request_manifest a JOIN request_manifest b
     USING (request_id)
   WHERE a.run_id = c.run_id AND b.run_id = c.previous_run_id AND a.payment_id <> b.payment_id)
    AS reused_request_ids
FROM compared c
