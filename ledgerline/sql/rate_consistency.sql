SELECT r.currency, CAST(r.usd_rate AS DOUBLE) / CAST(r.eur_rate AS DOUBLE) AS implied,
       (CAST(r.usd_rate AS DOUBLE) / CAST(r.eur_rate AS DOUBLE)) / CAST(e.usd_rate AS DOUBLE) - 1 AS deviation
FROM rate_table r JOIN rate_table e ON e.currency = 'EUR'
WHERE r.currency <> 'EUR' AND r.usd_rate IS NOT NULL AND r.eur_rate IS NOT NULL AND r.eur_rate <> 0
  AND abs((CAST(r.usd_rate AS DOUBLE) / CAST(r.eur_rate AS DOUBLE)) / CAST(e.usd_rate AS DOUBLE) - 1) > 0.001
