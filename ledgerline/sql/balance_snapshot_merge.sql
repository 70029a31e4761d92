SELECT account, sum(mutation) AS balance, max(month) AS last_month
FROM (
  SELECT payer AS account, -eur_amount AS mutation, month FROM enriched WHERE eur_amount IS NOT NULL
  UNION ALL
  SELECT receiver, eur_amount, month FROM enriched WHERE eur_amount IS NOT NULL
) legs
WHERE account IS NOT NULL AND month BETWEEN DATE '2021-01-01' AND DATE '2024-12-01'
GROUP BY account
