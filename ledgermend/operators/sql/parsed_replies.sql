-- Each decryption call with its usable reply as doc, and the member that holds its answer.
SELECT *,
  CASE WHEN json_type(doc, '$.decrypted') IS NOT NULL THEN 'decrypted'
       WHEN json_type(doc, '$.data') IS NOT NULL THEN 'data' ELSE 'token' END AS taken_from
FROM (
  SELECT *, {{strict_json}} AS doc
  FROM (SELECT *, CASE WHEN status_code < 400 THEN reply_body END AS json_source FROM decrypt_reply)
)
