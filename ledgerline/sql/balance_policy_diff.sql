, legs_sum AS (
  SELECT account, sum(mutation) AS s FROM (
    SELECT payer AS account, -eur_amount AS mutation FROM enriched WHERE eur_amount IS NOT NULL
    UNION
    SELECT receiver, eur_amount FROM enriched WHERE eur_amount IS NOT NULL) x GROUP BY account),
tx_sum AS (
  SELECT account, sum(mutation) AS s FROM (
    SELECT payer AS account, -eur_amount AS mutation FROM priced_payments
    UNION ALL
    SELECT receiver, eur_amount FROM priced_payments) x GROUP BY account),
none_sum AS (
  SELECT account, sum(mutation) AS s FROM (
    SELECT payer AS account, -eur_amount AS mutation FROM enriched WHERE eur_amount IS NOT NULL
    UNION ALL
    SELECT receiver, eur_amount FROM enriched WHERE eur_amount IS NOT NULL) x GROUP BY account)
SELECT l.account, c.name, l.s AS legs_sum, t.s AS transactions_sum, n.s AS none_sum
FROM legs_sum l
JOIN company_table c ON c.iban = l.account
JOIN tx_sum t ON t.account = l.account
JOIN none_sum n ON n.account = l.account
WHERE NOT (l.s = t.s AND l.s = n.s)
