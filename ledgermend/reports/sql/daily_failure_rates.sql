WITH days AS (
  SELECT source_application_cd, payment_create_dt::DATE AS created_date, count(*) AS payments,
    count(*) FILTER (payment_status_cd = 'Posting_Error') AS failed
  FROM (SELECT DISTINCT * FROM payment) WHERE payment_create_dt IS NOT NULL GROUP BY ALL
)
SELECT d.*, d.failed / d.payments AS failure_rate, sum(b.failed) / sum(b.payments) AS baseline_rate,
  coalesce(d.failed >= 5 AND d.failed * sum(b.payments) > 2 * sum(b.failed) * d.payments, false)
    AS is_spike
FROM days d LEFT JOIN days b
  ON d.source_application_cd IS NOT DISTINCT FROM b.source_application_cd
  AND b.created_date BETWEEN d.created_date - 28 AND d.created_date - 1
GROUP BY d.source_application_cd, d.created_date, d.payments, d.failed
