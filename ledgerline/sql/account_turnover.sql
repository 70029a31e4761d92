SELECT account,
       count(*) FILTER (WHERE side = 'in') AS n_in,
       count(*) FILTER (WHERE side = 'out') AS n_out,
       coalesce(sum(eur_amount) FILTER (WHERE side = 'in'), 0) AS eur_in,
       coalesce(sum(eur_amount) FILTER (WHERE side = 'out'), 0) AS eur_out
FROM (
  SELECT receiver AS account, 'in' AS side, eur_amount FROM priced_payments
  UNION ALL
  SELECT payer AS account, 'out' AS side, eur_amount FROM priced_payments
) l
WHERE account IS NOT NULL
GROUP BY account
