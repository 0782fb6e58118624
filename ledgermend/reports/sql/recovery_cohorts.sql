WITH changes AS ({{counted_changes}}),
failures AS (
  SELECT payment_id, min(changed_at) AS failed_at, min(place) AS first_place,
    max(place) AS last_place
  FROM changes WHERE payment_status_cd = 'Posting_Error' GROUP BY payment_id
), fates AS (
  SELECT failed_at, epoch_us(min(c.changed_at)) - epoch_us(failed_at) AS wait,
    min(c.place) < last_place AS has_relapsed
  FROM failures f LEFT JOIN changes c ON c.payment_id = f.payment_id AND c.place > f.first_place
    AND c.payment_status_cd = 'Settlement_Completed'
  GROUP BY f.payment_id, failed_at, last_place
)
SELECT date_trunc('week', failed_at)::DATE AS cohort_week, count(*) AS failed,
  count(wait) AS recovered, count(*) FILTER (wait <= 168 * 3.6e9) AS within_7_days,
  count(*) FILTER (wait <= 720 * 3.6e9) AS within_30_days,
  count(*) FILTER (has_relapsed) AS relapsed, median(wait::DOUBLE) / 3.6e9 AS median_hours
FROM fates GROUP BY cohort_week
