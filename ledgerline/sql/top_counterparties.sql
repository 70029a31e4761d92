-- Per payment and company: the other party of each own account involved;
-- a self-transfer once, a payment between two own accounts for both.
SELECT company_id, CAST(rank AS INTEGER) AS rank, counterparty, eur_volume
FROM (
  SELECT company_id, counterparty, eur_volume,
         row_number() OVER (PARTITION BY company_id ORDER BY eur_volume DESC, counterparty) AS rank
  FROM (
    SELECT company_id, counterparty, sum(eur_amount) AS eur_volume
    FROM (
      SELECT ct.company_id, p.receiver AS counterparty, p.eur_amount
      FROM priced_payments p JOIN company_table ct ON p.payer = ct.iban
      UNION ALL
      SELECT ct.company_id, p.payer AS counterparty, p.eur_amount
      FROM priced_payments p JOIN company_table ct ON p.receiver = ct.iban
      WHERE p.payer IS DISTINCT FROM p.receiver
    ) x
    WHERE counterparty IS NOT NULL
    GROUP BY company_id, counterparty
  ) v
) r
WHERE rank <= 5
