SELECT token, doc ->> ('$.' || taken_from) AS plain_value, call_id, called_at,
  min(called_at) OVER (PARTITION BY token) AS first_called_at
FROM ({{parsed_replies}})
WHERE taken_from <> 'token' AND json_type(doc, '$.' || taken_from) = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY token ORDER BY called_at DESC, call_id DESC) = 1
