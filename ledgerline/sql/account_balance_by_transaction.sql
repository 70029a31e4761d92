SELECT c.name, b.account, b.sum
FROM (
  SELECT account, sum(mutation) AS sum
  FROM (
    SELECT payer AS account, -eur_amount AS mutation FROM priced_payments
    UNION ALL
    SELECT receiver AS account, eur_amount AS mutation FROM priced_payments
  ) AS legs
  GROUP BY account
) AS b
JOIN company_table c ON c.iban = b.account
