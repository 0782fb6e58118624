-- Each call once, with the payment that the manifest gives it.
SELECT DISTINCT r.*, m.payment_id
FROM post_response r JOIN request_manifest m USING (run_id, request_id)
