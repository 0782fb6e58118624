-- Whole cents are exact as doubles, and so are their halves and quarters.
WITH once AS (
  SELECT DISTINCT *, (payment_amt::DECIMAL(38, 2) * 100)::DOUBLE AS cents FROM payment
  WHERE billing_application_accnt_id IS NOT NULL AND payment_amt IS NOT NULL
), centred AS (
  SELECT *, median(cents) OVER account AS middle FROM once
  WINDOW account AS (PARTITION BY billing_application_accnt_id)
  QUALIFY count(*) OVER account >= 8
), measured AS (
  SELECT *, median(abs(cents - middle)) OVER (PARTITION BY billing_application_accnt_id) AS spread
  FROM centred
)
SELECT payment_id, billing_application_accnt_id, payment_amt, middle / 100 AS median_amt,
  spread / 100 AS median_deviation
FROM measured
WHERE payment_status_cd = 'Posting_Error' AND spread > 0 AND abs(cents - middle) > 10 * spread
