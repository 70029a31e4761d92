SELECT co.company_id, co.name,
       coalesce(sum(CASE WHEN l.side = 'in' THEN l.eur_amount END), 0) AS income,
       coalesce(sum(CASE WHEN l.side = 'out' THEN l.eur_amount END), 0) AS expenses,
       coalesce(sum(CASE WHEN l.side = 'in' THEN l.eur_amount END), 0)
         - coalesce(sum(CASE WHEN l.side = 'out' THEN l.eur_amount END), 0) AS balance
FROM (SELECT company_id, min(name) AS name FROM company_table GROUP BY company_id) co
LEFT JOIN company_table ct ON ct.company_id = co.company_id
LEFT JOIN (
  SELECT receiver AS account, 'in' AS side, eur_amount FROM priced_payments
  UNION ALL
  SELECT payer AS account, 'out' AS side, eur_amount FROM priced_payments
) l ON l.account = ct.iban
GROUP BY co.company_id, co.name
