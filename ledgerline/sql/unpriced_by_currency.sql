SELECT p.currency, sum(p.copies) AS rows, count(*) AS payments,
       sum(p.amount * p.copies) AS amount_total
FROM payments p
WHERE p.currency IS NULL OR p.currency NOT IN (SELECT currency FROM rate_table)
GROUP BY p.currency
