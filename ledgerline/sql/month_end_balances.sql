SELECT c.name, m.account, m.month, m.net,
       sum(m.net) OVER (PARTITION BY m.account ORDER BY m.month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS closing_balance
FROM (
  SELECT account, month, sum(mutation) AS net
  FROM (
    SELECT payer AS account, month, -eur_amount AS mutation FROM priced_payments
    UNION ALL
    SELECT receiver AS account, month, eur_amount AS mutation FROM priced_payments
  ) legs
  WHERE account IS NOT NULL
  GROUP BY account, month
) m
JOIN company_table c ON c.iban = m.account
