WITH units AS (
  SELECT DISTINCT source_application_cd, input_channel_cd, payment_id
  FROM ({{eligible_payments}}) WHERE payment_amt IS NOT NULL
)
SELECT *,
  (row_number() OVER (stratum ORDER BY sha256('review:' || payment_id)))::INTEGER AS draw_no,
  count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 20) AS weight
FROM units
WINDOW stratum AS (PARTITION BY source_application_cd, input_channel_cd)
QUALIFY draw_no <= 20
