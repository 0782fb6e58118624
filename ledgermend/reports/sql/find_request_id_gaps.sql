SELECT run_id, number + 1 AS first_missing_id,
  lead(number) OVER (PARTITION BY run_id ORDER BY number) - 1 AS last_missing_id,
  last_missing_id - number AS missing
FROM (
  SELECT run_id, TRY_CAST(request_id AS BIGINT) AS number
  FROM ({{valid_lines}}) WHERE regexp_full_match(request_id, '[0-9]{1,18}')
)
QUALIFY missing > 0
