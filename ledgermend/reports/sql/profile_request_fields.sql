WITH RECURSIVE nodes AS MATERIALIZED (
  SELECT file_name, byte_offset, run_id, id, parent, key, type
  FROM ({{valid_lines}}), LATERAL json_tree(doc)
), walk AS (
  SELECT file_name, byte_offset, run_id, id, type, NULL::VARCHAR AS path
  FROM nodes WHERE parent IS NULL
  UNION ALL
  SELECT n.file_name, n.byte_offset, n.run_id, n.id, n.type,
    CASE WHEN w.type = 'ARRAY' THEN w.path || '[]' ELSE concat_ws('.', w.path, n.key) END
  FROM walk w JOIN nodes n
    ON n.file_name = w.file_name AND n.byte_offset = w.byte_offset AND n.parent = w.id
)
SELECT path,
  CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
       WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
  count(*) AS value_count, count(DISTINCT (file_name, byte_offset)) AS line_count,
  min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM walk WHERE path IS NOT NULL GROUP BY ALL
