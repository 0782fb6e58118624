SELECT payment_id, period_no, payment_status_cd, valid_from, valid_to,
  valid_to IS NULL AS is_current, changes
FROM ({{status_periods}})
