, span AS (
  SELECT account, max("timestamp") AS last_timestamp, count(*) AS payments
  FROM (
    SELECT payer AS account, rail, trade_id, payer, receiver, amount, currency, "timestamp" FROM payments
    UNION
    SELECT receiver AS account, rail, trade_id, payer, receiver, amount, currency, "timestamp" FROM payments
  ) x
  WHERE account IS NOT NULL
  GROUP BY account
)
SELECT s.account, c.company_id, c.name, s.last_timestamp, s.payments
FROM span s JOIN company_table c ON c.iban = s.account
WHERE s.last_timestamp < (SELECT max(last_timestamp) FROM span) - INTERVAL 90 DAY
