WITH cells AS (
  FROM (SELECT payment_id AS id, COLUMNS(*)::VARCHAR FROM payment)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), layout AS (
  SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE payment)
), differing AS (
  SELECT id, column_name, place FROM cells JOIN layout USING (column_name)
  GROUP BY ALL HAVING count(DISTINCT [value]) > 1
), versions AS (
  SELECT DISTINCT * FROM payment
), requests AS (
  SELECT DISTINCT * EXCLUDE (payment_create_dt) FROM payment
  WHERE payment_status_cd = 'Posting_Error'
)
SELECT payment_id, count(*) AS row_count,
  (SELECT count(*) FROM versions v WHERE v.payment_id = p.payment_id) AS version_count,
  (SELECT count(*) FROM requests r WHERE r.payment_id = p.payment_id) AS request_versions,
  coalesce((SELECT string_agg(column_name, ',' ORDER BY place) FROM differing
            WHERE id = p.payment_id), '') AS differing_columns
FROM payment p GROUP BY payment_id HAVING count(*) > 1
