-- Unbroken sequences of a payment's changes to one status.
WITH islands AS (
  SELECT *,
    place - row_number() OVER (PARTITION BY payment_id, payment_status_cd ORDER BY place) AS island
  FROM ({{counted_changes}})
), periods AS (
  SELECT payment_id, payment_status_cd, min(place) AS first_place, min(changed_at) AS valid_from,
    arg_min(change_id, place) AS first_change_id, count(*) AS changes
  FROM islands GROUP BY payment_id, payment_status_cd, island
)
SELECT *, row_number() OVER w AS period_no, lead(valid_from) OVER w AS valid_to,
  lead(payment_status_cd) OVER w AS next_status
FROM periods WINDOW w AS (PARTITION BY payment_id ORDER BY first_place)
