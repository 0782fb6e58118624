WITH latest AS (
  SELECT * FROM ({{counted_changes}}) QUALIFY place = max(place) OVER (PARTITION BY payment_id)
)
SELECT payment_id, p.payment_status_cd AS old_status,
  coalesce(latest.payment_status_cd, old_status) AS new_status, change_id, changed_at
FROM payment p LEFT JOIN latest USING (payment_id)
