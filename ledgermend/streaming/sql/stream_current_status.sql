SELECT payment_id, payment_status_cd, change_id, changed_at,
  min(changed_at) FILTER (payment_status_cd = 'Posting_Error') OVER w AS first_failed_at
FROM ({{counted_changes}})
WINDOW w AS (PARTITION BY payment_id)
QUALIFY place = max(place) OVER w
