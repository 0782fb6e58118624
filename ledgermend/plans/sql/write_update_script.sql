SELECT payment_id,
  'UPDATE payment SET PAYMENT_STATUS_CD = ''Settlement_Completed'' WHERE PAYMENT_ID = '''
    || payment_id || ''';' AS statement
FROM ({{eligible_payments}})
