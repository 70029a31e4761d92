SELECT * FROM normalized
WHERE rail = 'sepa'
  AND "timestamp" BETWEEN TIMESTAMP '2023-03-01 00:00:00' AND TIMESTAMP '2023-03-31 23:59:59.999999'
