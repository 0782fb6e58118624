WITH good AS (
  SELECT token, called_at, doc ->> ('$.' || taken_from) AS answer
  FROM ({{parsed_replies}})
  WHERE taken_from <> 'token' AND json_type(doc, '$.' || taken_from) = 'VARCHAR'
)
SELECT token, count(DISTINCT answer) AS answers, count(*) AS good_calls,
  count(*) FILTER (answer = plain_value) AS calls_for_latest_answer,
  max(good.called_at) AS last_called_at
FROM good JOIN ({{upsert_decrypt_cache}}) USING (token)
GROUP BY token HAVING answers > 1
