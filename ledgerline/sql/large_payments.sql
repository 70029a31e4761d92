SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", eur_amount
FROM priced_payments WHERE eur_amount >= 1000000
