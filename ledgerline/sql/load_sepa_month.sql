-- without: id
SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", month
FROM normalized WHERE rail = 'sepa' AND month = DATE '2023-03-01'
