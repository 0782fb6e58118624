-- The column json_source as JSON, or null. DuckDB by itself would also accept NaN, infinity,
-- trailing commas and repeated keys.
CASE
  WHEN json_valid(json_source)
    AND NOT regexp_matches(
      regexp_replace(json_source, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
    AND NOT EXISTS (
      SELECT 1 FROM json_tree(TRY_CAST(json_source AS JSON))
      GROUP BY parent, key HAVING count(*) > 1)
  THEN TRY_CAST(json_source AS JSON)
END
