SELECT account, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) AS payments, count(DISTINCT month) AS active_months
FROM (
  SELECT payer AS account, rail, trade_id, payer, receiver, amount, currency, "timestamp", month FROM payments
  UNION
  SELECT receiver AS account, rail, trade_id, payer, receiver, amount, currency, "timestamp", month FROM payments
) x
WHERE account IS NOT NULL
GROUP BY account
