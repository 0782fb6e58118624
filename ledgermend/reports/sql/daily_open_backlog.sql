WITH changes AS ({{counted_changes}}),
days AS (
  SELECT unnest(generate_series(min(changed_at)::DATE, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE
    AS backlog_date
  FROM changes
), open_days AS (
  SELECT payment_id, backlog_date
  FROM ({{status_periods}}) JOIN days
    ON backlog_date >= valid_from::DATE AND backlog_date < coalesce(valid_to::DATE, 'infinity')
  WHERE payment_status_cd = 'Posting_Error'
), counted AS (
  SELECT days.backlog_date, count(today.payment_id) AS open_payments,
    count(yesterday.payment_id) AS stayed
  FROM days LEFT JOIN open_days today USING (backlog_date)
    LEFT JOIN open_days yesterday
    ON yesterday.payment_id = today.payment_id AND yesterday.backlog_date = days.backlog_date - 1
  GROUP BY ALL
)
SELECT backlog_date, open_payments, open_payments - stayed AS entered,
  lag(open_payments, 1, 0) OVER (ORDER BY backlog_date) - stayed AS cleared
FROM counted
