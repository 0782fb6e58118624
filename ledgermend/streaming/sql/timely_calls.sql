-- Each call that was logged within a day, once.
SELECT DISTINCT * FROM post_response WHERE logged_at <= sent_at + INTERVAL 24 HOUR
