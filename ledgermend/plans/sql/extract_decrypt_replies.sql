SELECT call_id, token,
  CASE WHEN taken_from = 'token' THEN token ELSE doc ->> ('$.' || taken_from) END AS value,
  taken_from
FROM ({{parsed_replies}})
