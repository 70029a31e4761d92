SELECT ct.company_id, l.currency,
       count(*) FILTER (WHERE l.side = 'in') AS n_in,
       count(*) FILTER (WHERE l.side = 'out') AS n_out,
       coalesce(sum(l.amount) FILTER (WHERE l.side = 'in'), 0) AS amount_in,
       coalesce(sum(l.amount) FILTER (WHERE l.side = 'out'), 0) AS amount_out,
       coalesce(sum(l.eur_amount) FILTER (WHERE l.side = 'in'), 0) AS eur_in,
       coalesce(sum(l.eur_amount) FILTER (WHERE l.side = 'out'), 0) AS eur_out
FROM (
  SELECT receiver AS account, 'in' AS side, currency, amount, eur_amount FROM priced_payments
  UNION ALL
  SELECT payer AS account, 'out' AS side, currency, amount, eur_amount FROM priced_payments
) l
JOIN company_table ct ON ct.iban = l.account
GROUP BY ct.company_id, l.currency
