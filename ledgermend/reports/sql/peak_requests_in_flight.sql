WITH calls AS (
  SELECT DISTINCT response_id, sent_at, sent_at + to_milliseconds(elapsed_ms) AS ends_at
  FROM post_response WHERE elapsed_ms > 0
), loads AS (
  SELECT c.response_id, c.sent_at, count(*) AS in_flight
  FROM calls c JOIN calls other ON other.sent_at <= c.sent_at AND other.ends_at > c.sent_at
  GROUP BY ALL
)
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS calls,
  max(in_flight) AS peak_in_flight, first(sent_at ORDER BY in_flight DESC, sent_at) AS peak_at
FROM loads GROUP BY hour_start
