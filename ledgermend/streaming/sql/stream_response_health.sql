SELECT time_bucket(INTERVAL 5 MINUTE, sent_at) - to_minutes(shift) AS window_start,
  count(*) AS calls, count(*) FILTER (status_code BETWEEN 200 AND 299) AS posted,
  count(*) FILTER (status_code BETWEEN 400 AND 499) AS rejected,
  count(*) FILTER (status_code IS NULL OR status_code BETWEEN 500 AND 599) AS down,
  avg(elapsed_ms) AS mean_elapsed_ms, down >= 3 AND 2 * down > calls AS should_pause
FROM (SELECT *, unnest([0, 5, 10]) AS shift FROM ({{timely_calls}}))
GROUP BY window_start
