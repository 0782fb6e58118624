WITH named AS (
  SELECT payment_id, count(*) AS statements
  FROM ({{script_statements}}) JOIN repost_run USING (run_id)
  WHERE {{is_approved}}
  GROUP BY payment_id
)
SELECT payment_id, statements, count(p.payment_id) AS matched_rows,
  count(p.payment_id) FILTER (payment_status_cd IS DISTINCT FROM 'Settlement_Completed')
    AS changed_rows
FROM named LEFT JOIN payment p USING (payment_id)
GROUP BY ALL
