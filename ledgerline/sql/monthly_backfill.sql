-- without: id
-- The stored table after the backfill, without the open-valued id.
SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", month
FROM normalized WHERE month BETWEEN DATE '2021-01-01' AND DATE '2024-12-01'
