SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", month, copies, first_fetched_at
FROM payments
