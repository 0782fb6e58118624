WITH calls AS (
  SELECT *, {{strict_json}} AS doc,
    timezone('America/New_York', timezone('UTC', sent_at)) AS eastern
  FROM (SELECT DISTINCT response_id, sent_at, request AS json_source FROM post_response)
)
SELECT response_id,
  replace(strftime(eastern, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
    || printf('-%02d:00', date_diff('hour', eastern, sent_at)) AS send_time_stamp,
  strftime(eastern, '%Y-%m-%dT00:00:00') AS process_date,
  CASE WHEN json_type(doc, '$.requestInfo.paymentInfo.paymentProcessDate') = 'VARCHAR'
       THEN doc ->> '$.requestInfo.paymentInfo.paymentProcessDate' END AS staged_process_date,
  process_date <> staged_process_date AS is_stale
FROM calls
