-- Every request line with its number, class and id. `strings` and `numbers` hold the payment fields
-- of those JSON types.
WITH trimmed AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no,
    regexp_replace(line_text, {{outer_white_space}}, '', 'g') AS json_source
  FROM request_line
), parsed AS (
  SELECT *, {{strict_json}} AS doc FROM trimmed
)
SELECT *,
  CASE WHEN json_source = '' THEN 'blank'
       WHEN doc IS NULL THEN 'malformed'
       WHEN json_type(doc) <> 'OBJECT' THEN 'bad_shape'
       WHEN json_type(doc, '$.headerInfo') <> 'OBJECT' THEN 'bad_shape'
       ELSE 'valid' END AS line_class,
  CASE WHEN line_class = 'valid' THEN {{request_id}} END AS request_id,
  (SELECT map(list(key), list(value ->> '$')) FROM json_each(doc, '$.requestInfo.paymentInfo')
   WHERE type = 'VARCHAR' AND key IS NOT NULL) AS strings,
  (SELECT map(list(key), list(value::DOUBLE)) FROM json_each(doc, '$.requestInfo.paymentInfo')
   WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND key IS NOT NULL) AS numbers
FROM parsed
