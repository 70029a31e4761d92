SELECT CAST(row_number() OVER (ORDER BY payments DESC, account) AS INTEGER) AS rank, account, payments
FROM (
  SELECT account, count(*) AS payments
  FROM (
    SELECT payer AS account, rail, trade_id, payer, receiver, amount, currency, "timestamp" FROM payments
    UNION
    SELECT receiver AS account, rail, trade_id, payer, receiver, amount, currency, "timestamp" FROM payments
  ) x
  WHERE account IS NOT NULL
  GROUP BY account
) c
ORDER BY payments DESC, account
LIMIT 100
