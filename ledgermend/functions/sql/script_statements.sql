-- The script lines that are statements, with the id that each names.
SELECT run_id, digits::BIGINT AS payment_id
FROM (
  SELECT run_id, regexp_extract(
    regexp_replace(line_text, {{outer_white_space}}, '', 'g'),
    '^UPDATE payment SET PAYMENT_STATUS_CD = ''Settlement_Completed'''
      || ' WHERE PAYMENT_ID = ''([0-9]{1,18})'';$', 1) AS digits
  FROM update_script_line
)
WHERE digits <> ''
