WITH requests AS (
  SELECT run_id, request_id, TRY_CAST(numbers['paymentAmount'] AS DECIMAL(18, 2)) AS staged_amount
  FROM ({{valid_lines}}) WHERE request_id <> 'unknown'
  QUALIFY row_number() OVER (PARTITION BY run_id, request_id ORDER BY file_name, byte_offset) = 1
), fates AS (
  SELECT run_id, request_id,
    CASE WHEN bool_or(outcome = 'posted') THEN 'posted'
         ELSE last(outcome ORDER BY sent_at, response_id) END AS ending
  FROM ({{normalize_responses}}) JOIN post_response USING (response_id, run_id, request_id)
  GROUP BY ALL
)
SELECT run_id, coalesce(ending, 'unanswered') AS fate, count(*) AS requests,
  count(*) - count(staged_amount) AS without_amount,
  coalesce(sum(staged_amount), 0)::DECIMAL(28, 2) AS amount
FROM requests LEFT JOIN fates USING (run_id, request_id)
GROUP BY ALL
