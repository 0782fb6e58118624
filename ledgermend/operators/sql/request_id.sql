-- The id of the request in the JSON column doc.
CASE WHEN json_type(doc, '$.headerInfo.requestId') IS NULL THEN 'unknown'
     ELSE doc ->> '$.headerInfo.requestId' END
