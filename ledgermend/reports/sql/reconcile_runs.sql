WITH lines AS (SELECT run_id FROM ({{valid_lines}})),
script AS ({{script_statements}}),
linked AS ({{linked_calls}}),
counted AS (
  SELECT *,
    (SELECT count(DISTINCT request_id) FROM request_manifest WHERE run_id = r.run_id) AS staged,
    (SELECT count(*) FROM lines WHERE run_id = r.run_id) AS valid_lines,
    (SELECT count(*) FROM script WHERE run_id = r.run_id) AS statements,
    (SELECT count(DISTINCT response_id) FROM post_response WHERE run_id = r.run_id) AS responses,
    (SELECT count(*) FROM linked WHERE run_id = r.run_id) AS linked_responses,
    (SELECT count(DISTINCT request_id) FROM linked WHERE run_id = r.run_id) AS answered,
    (SELECT count(DISTINCT request_id) FROM linked
     WHERE run_id = r.run_id AND status_code BETWEEN 200 AND 299) AS posted
  FROM repost_run r
)
SELECT run_id, staged, valid_lines, statements, responses,
  responses - linked_responses AS unlinked_responses, answered, posted,
  CASE WHEN responses = 0 THEN 'no_responses'
       WHEN run_profile = 'full' AND NOT {{is_approved}} THEN 'unapproved'
       WHEN answered < staged THEN 'incomplete' ELSE 'complete' END AS state
FROM counted
