SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", month, fetched_at FROM normalized
