SELECT
  (3 - bit_count(grouping(source_application_cd, input_channel_cd, payment_method_cd)))::INTEGER
    AS level,
  source_application_cd, input_channel_cd, payment_method_cd,
  count(payment_amt) AS requests, count(*) - count(payment_amt) AS rejects,
  count(DISTINCT billing_application_accnt_id) FILTER (payment_amt IS NOT NULL) AS accounts,
  coalesce(sum(payment_amt), 0)::DECIMAL(28, 2) AS total_amount,
  coalesce(sum(convenience_fee_amt) FILTER (payment_amt IS NOT NULL), 0)::DECIMAL(28, 2)
    AS total_fee
FROM ({{eligible_payments}})
GROUP BY ROLLUP (source_application_cd, input_channel_cd, payment_method_cd)
