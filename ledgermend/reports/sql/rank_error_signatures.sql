WITH failures AS (
  SELECT *, list_transform(
    list_filter(json_extract(doc, '$.errors[*].message'), lambda m: json_type(m) = 'VARCHAR'),
    lambda m: m ->> '$') AS listed
  FROM ({{parsed_bodies}})
  WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299
), messages AS (
  SELECT *, unnest(CASE WHEN len(listed) > 0 THEN listed
                        ELSE [split_part(response_body, chr(10), 1)] END) AS message
  FROM failures
)
SELECT trim(regexp_replace(regexp_replace(
    translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS signature,
  count(DISTINCT response_id) AS responses, count(DISTINCT run_id) AS runs,
  min(sent_at) AS first_seen, max(sent_at) AS last_seen,
  rank() OVER (ORDER BY count(DISTINCT response_id) DESC) AS position
FROM messages GROUP BY signature
