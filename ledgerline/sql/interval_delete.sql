-- without: id
-- Stored rows after the delete, without the open-valued id.
SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", month
FROM normalized
WHERE month BETWEEN DATE '2021-01-01' AND DATE '2024-12-01'
  AND NOT ("timestamp" BETWEEN TIMESTAMP '2023-03-10 00:00:00' AND TIMESTAMP '2023-03-20 23:59:59.999999')
