WITH lost AS (
  SELECT DISTINCT run_id, request_id, payment_id, run_profile, started_at
  FROM request_manifest JOIN repost_run USING (run_id)
    ANTI JOIN ({{valid_lines}}) USING (run_id, request_id)
), versions AS (
  SELECT DISTINCT * EXCLUDE (payment_create_dt) FROM payment
  WHERE payment_status_cd = 'Posting_Error' AND payment_amt IS NOT NULL
), sole AS (
  SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY payment_id) = 1
)
SELECT run_id, request_id, payment_id,
  CASE WHEN sole.payment_id IS NOT NULL THEN 'rebuilt'
       WHEN due.payment_id IS NOT NULL THEN 'ambiguous'
       ELSE 'not_due' END AS outcome,
  payment_amt,
  CASE WHEN outcome = 'rebuilt' AND run_profile = 'full'
       THEN coalesce(upper(replace(card_type_cd, 'ß', 'ss')), '')
       ELSE card_type_cd END AS card_type,
  CASE WHEN outcome = 'rebuilt' THEN coalesce(business_nm, first_nm, '.') END AS business_name,
  CASE WHEN outcome = 'rebuilt' THEN
    strftime(timezone('America/New_York', timezone('UTC', started_at)), '%Y-%m-%dT00:00:00')
  END AS payment_process_date
FROM lost LEFT JOIN sole USING (payment_id)
  LEFT JOIN (SELECT DISTINCT payment_id FROM versions) due USING (payment_id)
