SELECT account, substr(account, 1, 2) AS country, count(*) AS payments,
       coalesce(sum(eur_amount), 0) AS eur_volume
FROM (
  SELECT x.account, x.eur_amount
  FROM (
    SELECT p.payer AS account, p.rail, p.trade_id, p.payer, p.receiver, p.amount, p.currency, p."timestamp",
           CAST(p.amount AS DECIMAL(28,4)) * r.eur_rate AS eur_amount
    FROM payments p LEFT JOIN rate_table r ON p.currency = r.currency
    UNION
    SELECT p.receiver, p.rail, p.trade_id, p.payer, p.receiver, p.amount, p.currency, p."timestamp",
           CAST(p.amount AS DECIMAL(28,4)) * r.eur_rate
    FROM payments p LEFT JOIN rate_table r ON p.currency = r.currency
  ) x
  WHERE x.account IS NOT NULL AND x.account NOT IN (SELECT iban FROM company_table)
) y
GROUP BY account
