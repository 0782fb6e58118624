SELECT first_change_id, payment_id, valid_from AS failed_at, valid_to AS left_at, next_status
FROM ({{status_periods}})
WHERE payment_status_cd = 'Posting_Error'
  AND coalesce(valid_to, (SELECT max(changed_at) FROM ({{counted_changes}})))
    > valid_from + INTERVAL 168 HOUR
