WITH rules AS (
  SELECT source_application_cd AS source, input_channel_cd AS channel,
    count(*) FILTER (rule_nm = 'VendorForPayment') AS rule_count
  FROM payment_process_rule_ref GROUP BY ALL
), used AS (
  SELECT source_application_cd AS source, input_channel_cd AS channel,
    count(DISTINCT payment_id) AS ids,
    count(DISTINCT payment_id) FILTER (payment_status_cd = 'Posting_Error') AS failed_ids
  FROM payment GROUP BY ALL
)
SELECT coalesce(r.source, u.source) AS source_application_cd,
  coalesce(r.channel, u.channel) AS input_channel_cd,
  coalesce(rule_count, 0) AS vendor_rules, coalesce(ids, 0) AS payments,
  coalesce(failed_ids, 0) AS failed_payments,
  CASE WHEN source_application_cd IS NULL OR input_channel_cd IS NULL THEN 'null_key'
       WHEN failed_payments > 0 AND vendor_rules = 0 THEN 'uncovered'
       WHEN vendor_rules > 0 AND payments = 0 THEN 'unused_rule'
       WHEN vendor_rules > 1 THEN 'repeated_rule' ELSE 'ok' END AS finding
FROM rules r FULL JOIN used u
  ON r.source IS NOT DISTINCT FROM u.source AND r.channel IS NOT DISTINCT FROM u.channel
