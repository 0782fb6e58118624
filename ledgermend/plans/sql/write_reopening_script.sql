SELECT payment_id, payment_amt, last_status_code,
  'UPDATE payment SET PAYMENT_STATUS_CD = ''Posting_Error'' WHERE PAYMENT_ID = '''
    || payment_id || ''';' AS statement
FROM ({{find_unconfirmed_settlements}})
WHERE last_status_code BETWEEN 400 AND 499 AND last_status_code <> 409
