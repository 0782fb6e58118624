WITH aged AS (
  SELECT DISTINCT *, DATE '2025-07-01' - payment_create_dt::DATE AS age
  FROM payment WHERE payment_status_cd = 'Posting_Error'
)
SELECT billing_application_cd, source_application_cd, count(*) AS failed_rows,
  coalesce(sum(payment_amt) FILTER (age <= 30), 0)::DECIMAL(28, 2) AS amount_to_30,
  coalesce(sum(payment_amt) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(28, 2) AS amount_31_60,
  coalesce(sum(payment_amt) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(28, 2) AS amount_61_90,
  coalesce(sum(payment_amt) FILTER (age >= 91), 0)::DECIMAL(28, 2) AS amount_over_90,
  coalesce(sum(payment_amt) FILTER (age IS NULL), 0)::DECIMAL(28, 2) AS amount_undated,
  min(payment_create_dt) AS oldest_created
FROM aged GROUP BY ALL
