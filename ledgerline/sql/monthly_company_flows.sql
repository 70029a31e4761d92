SELECT company_id, month, inflow, outflow, net,
       sum(net) OVER (PARTITION BY company_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_balance
FROM (
  SELECT company_id, month,
         coalesce(sum(eur_amount) FILTER (WHERE side = 'in'), 0) AS inflow,
         coalesce(sum(eur_amount) FILTER (WHERE side = 'out'), 0) AS outflow,
         coalesce(sum(eur_amount) FILTER (WHERE side = 'in'), 0)
           - coalesce(sum(eur_amount) FILTER (WHERE side = 'out'), 0) AS net
  FROM (
    SELECT ct.company_id, p.month, 'in' AS side, p.eur_amount
    FROM priced_payments p JOIN company_table ct ON p.receiver = ct.iban
    UNION ALL
    SELECT ct.company_id, p.month, 'out' AS side, p.eur_amount
    FROM priced_payments p JOIN company_table ct ON p.payer = ct.iban
  ) l
  GROUP BY company_id, month
) m
