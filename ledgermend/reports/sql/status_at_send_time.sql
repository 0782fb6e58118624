SELECT response_id, r.payment_id, sent_at, arg_max(payment_status_cd, place) AS actual_status,
  arg_max(payment_status_cd, place) FILTER (received_at <= sent_at) AS known_status,
  actual_status IS NOT DISTINCT FROM 'Posting_Error' AS was_failed
FROM ({{linked_calls}}) r
  LEFT JOIN ({{counted_changes}}) c ON c.payment_id = r.payment_id AND changed_at <= sent_at
GROUP BY response_id, r.payment_id, sent_at
