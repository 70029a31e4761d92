SELECT account, sum(mutation) AS balance
FROM (
  SELECT payer AS account, -eur_amount AS mutation FROM enriched WHERE eur_amount IS NOT NULL
  UNION ALL
  SELECT receiver, eur_amount FROM enriched WHERE eur_amount IS NOT NULL
) legs
WHERE account IS NOT NULL
GROUP BY account
