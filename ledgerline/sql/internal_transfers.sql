SELECT a.company_id, p.rail, p.trade_id, p.payer, p.receiver, p.amount, p.currency, p."timestamp"
FROM payments p
JOIN company_table a ON p.payer = a.iban
JOIN company_table b ON p.receiver = b.iban
WHERE a.company_id = b.company_id
