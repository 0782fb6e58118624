-- Each change with a status once, with its place among its payment's changes.
SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY changed_at, change_id) AS place
FROM (SELECT DISTINCT * FROM payment_status_change WHERE payment_status_cd IS NOT NULL)
