WITH RECURSIVE uses AS (
  SELECT DISTINCT billing_application_accnt_id AS account,
    translate(regexp_replace(coalesce(answer, email_adrs), {{outer_white_space}}, '', 'g'),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
  FROM payment LEFT JOIN ({{rehearsal_decryptions}}) USING (email_adrs)
  WHERE billing_application_accnt_id IS NOT NULL
), personal AS (
  SELECT * FROM uses WHERE contains(address, '@') QUALIFY count(*) OVER (PARTITION BY address) <= 10
), links AS (
  SELECT a.account AS here, b.account AS there FROM personal a JOIN personal b USING (address)
), reach(account, member) AS (
  SELECT account, account FROM uses
  UNION
  SELECT account, there FROM reach JOIN links ON member = here
), clusters AS (
  SELECT account AS billing_application_accnt_id, min(member) AS cluster_id,
    count(*) AS cluster_size
  FROM reach GROUP BY account
), failures AS (
  SELECT cluster_id, count(DISTINCT payment_id) FILTER (payment_status_cd = 'Posting_Error')
    AS cluster_failed_payments
  FROM clusters JOIN payment USING (billing_application_accnt_id) GROUP BY cluster_id
)
SELECT * FROM clusters JOIN failures USING (cluster_id)
