-- Legs equal in account and signed amount count once (UNION), as the
-- classic balance view does.
SELECT c.name, b.account, b.sum
FROM (
  SELECT account, sum(mutation) AS sum
  FROM (
    SELECT payer AS account, -eur_amount AS mutation FROM enriched WHERE eur_amount IS NOT NULL
    UNION
    SELECT receiver AS account, eur_amount AS mutation FROM enriched WHERE eur_amount IS NOT NULL
  ) AS legs
  GROUP BY account
) AS b
JOIN company_table c ON c.iban = b.account
