SELECT c.name, b.account, b.balance
FROM (
  SELECT account, sum(mutation) AS balance
  FROM (
    SELECT payer AS account, -eur_amount AS mutation FROM priced_payments
    WHERE "timestamp" < TIMESTAMP '2023-07-01 00:00:00'
    UNION ALL
    SELECT receiver AS account, eur_amount AS mutation FROM priced_payments
    WHERE "timestamp" < TIMESTAMP '2023-07-01 00:00:00'
  ) AS legs
  GROUP BY account
) AS b
JOIN company_table c ON c.iban = b.account
