WITH accounts AS (
  SELECT billing_application_cd, billing_application_accnt_id, count(*) AS failed_rows,
    sum(payment_amt)::DECIMAL(28, 2) AS failed_amount
  FROM (SELECT DISTINCT * FROM payment)
  WHERE payment_status_cd = 'Posting_Error' AND billing_application_cd IS NOT NULL
    AND billing_application_accnt_id IS NOT NULL AND payment_amt IS NOT NULL
  GROUP BY ALL
)
SELECT billing_application_cd,
  (row_number() OVER (billing ORDER BY failed_amount DESC, billing_application_accnt_id))::INTEGER
    AS position,
  billing_application_accnt_id, failed_rows, failed_amount,
  failed_amount::DOUBLE / nullif(sum(failed_amount) OVER billing, 0)::DOUBLE AS amount_share
FROM accounts
WINDOW billing AS (PARTITION BY billing_application_cd)
QUALIFY position <= 20
