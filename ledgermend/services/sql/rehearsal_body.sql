-- The body that goes with the stand-in's status_code.
CASE status_code WHEN 200 THEN '{"result":"ok"}' WHEN 400 THEN '{"result":"rejected"}'
     WHEN 500 THEN 'upstream error' ELSE 'Request failed: timeout' END
