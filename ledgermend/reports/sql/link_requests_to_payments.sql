WITH orphans AS (
  SELECT file_name, byte_offset, nullif(strings['vendorPaymentId'], '') AS vendor_id,
    nullif(strings['billingAccountNumber'], '') AS account,
    nullif(strings['orderOrInvoiceNumber'], '') AS order_id
  FROM ({{valid_lines}}) ANTI JOIN request_manifest USING (run_id, request_id)
), searched AS (
  SELECT *,
    (SELECT list(DISTINCT payment_id) FROM payment
     WHERE vendor_payment_id = vendor_id) AS by_vendor,
    (SELECT list(DISTINCT payment_id) FROM payment
     WHERE billing_application_accnt_id = account AND order_no = order_id) AS by_order
  FROM orphans
)
SELECT file_name, byte_offset,
  CASE WHEN by_vendor IS NOT NULL THEN 'vendor_id'
       WHEN by_order IS NOT NULL THEN 'account_order' ELSE 'none' END AS matched_by,
  len(coalesce(by_vendor, by_order, [])) AS candidates,
  CASE WHEN candidates = 1 THEN coalesce(by_vendor, by_order)[1] END AS payment_id
FROM searched
