WITH once AS (
  SELECT DISTINCT *, (payment_status_cd IS NOT DISTINCT FROM 'Posting_Error')::INTEGER AS is_failed
  FROM payment
), masked AS (
  SELECT is_failed, mask, list_transform(
    [source_application_cd, input_channel_cd, payment_method_cd, card_type_cd, payment_type_cd,
     customer_type_cd],
    lambda code, i: CASE WHEN (mask >> (i - 1)) & 1 = 1 THEN code END) AS codes
  FROM (SELECT *, unnest(range(1, 64)) AS mask FROM once)
  WHERE bit_count(mask) <= 3
), patterns AS (
  SELECT codes, count(*) AS payments, sum(is_failed)::BIGINT AS failed,
    (SELECT count(*) FROM once) AS all_payments, (SELECT sum(is_failed) FROM once) AS all_failed
  FROM masked WHERE list_count(codes) = bit_count(mask) GROUP BY codes
)
SELECT codes[1] AS source_application_cd, codes[2] AS input_channel_cd,
  codes[3] AS payment_method_cd, codes[4] AS card_type_cd, codes[5] AS payment_type_cd,
  codes[6] AS customer_type_cd, payments, failed,
  (failed * all_payments) / (payments * all_failed) AS lift
FROM patterns
WHERE all_failed > 0 AND 200 * failed >= all_failed
  AND 2 * failed * all_payments >= 3 * payments * all_failed
