SELECT f.account, c.company_id, f.month, count(*) AS new_counterparties
FROM (
  SELECT account, counterparty, min(month) AS month
  FROM (
    SELECT payer AS account, receiver AS counterparty, month FROM payments
    UNION ALL
    SELECT receiver AS account, payer AS counterparty, month FROM payments
  ) x
  WHERE account IS NOT NULL AND counterparty IS NOT NULL
  GROUP BY account, counterparty
) f
JOIN company_table c ON c.iban = f.account
GROUP BY f.account, c.company_id, f.month
