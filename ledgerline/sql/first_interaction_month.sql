-- One row per (company, country, payment): a payment between own accounts
-- with equal countries counts once.
SELECT company_id, country, min(month) AS first_month, count(*) AS payments
FROM (
  SELECT ct.company_id, substr(p.receiver, 1, 2) AS country, p.month,
         p.rail, p.trade_id, p.payer, p.receiver, p.amount, p.currency, p."timestamp"
  FROM payments p JOIN company_table ct ON p.payer = ct.iban WHERE p.receiver IS NOT NULL
  UNION
  SELECT ct.company_id, substr(p.payer, 1, 2) AS country, p.month,
         p.rail, p.trade_id, p.payer, p.receiver, p.amount, p.currency, p."timestamp"
  FROM payments p JOIN company_table ct ON p.receiver = ct.iban WHERE p.payer IS NOT NULL
) x
GROUP BY company_id, country
