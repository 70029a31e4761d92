-- One leg per party role held by a company account; the other party is the
-- counterparty (null counts as another country).
SELECT company_id, total, cross_border,
       CASE WHEN total <> 0 THEN CAST(cross_border AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM (
  SELECT company_id, sum(eur_amount) AS total,
         coalesce(sum(eur_amount) FILTER (
           WHERE counterparty IS NULL OR substr(account, 1, 2) <> substr(counterparty, 1, 2)), 0) AS cross_border
  FROM (
    SELECT ct.company_id, p.payer AS account, p.receiver AS counterparty, p.eur_amount
    FROM priced_payments p JOIN company_table ct ON p.payer = ct.iban
    UNION ALL
    SELECT ct.company_id, p.receiver, p.payer, p.eur_amount
    FROM priced_payments p JOIN company_table ct ON p.receiver = ct.iban
  ) legs
  GROUP BY company_id
) t
