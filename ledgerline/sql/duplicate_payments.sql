SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", count(*) AS copies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM normalized
GROUP BY rail, trade_id, payer, receiver, amount, currency, "timestamp"
HAVING count(*) >= 2
