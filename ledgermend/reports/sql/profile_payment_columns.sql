WITH cells AS (
  FROM (SELECT COLUMNS(*)::VARCHAR FROM payment)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), layout AS (
  SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE payment)
)
SELECT column_name, count(cells.column_name) AS row_count,
  row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
  CASE WHEN is_text THEN count(*) FILTER (value = '') END AS empty_count,
  CASE WHEN is_text THEN count(*) FILTER (regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$')) END
    AS padded_count,
  CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
