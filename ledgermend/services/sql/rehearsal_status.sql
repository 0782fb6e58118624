-- The stand-in's status for a first call with the column request_id.
CASE WHEN NOT coalesce(regexp_full_match(request_id, '[0-9]+'), false) THEN 400
     WHEN request_id LIKE '%0' THEN NULL
     WHEN request_id LIKE '%1' THEN 500
     WHEN request_id LIKE '%2' THEN 400
     ELSE 200 END
