SELECT n.rail, n.trade_id, n.payer, n.receiver, n.amount, n.currency, n."timestamp", n.month,
       CAST(n.amount AS DECIMAL(28,4)) * r.usd_rate AS usd_amount
FROM normalized n JOIN rate_table r ON n.currency = r.currency
