SELECT rail, month, currency, count(*) AS rows, sum(amount) AS amount_total
FROM normalized GROUP BY rail, month, currency
