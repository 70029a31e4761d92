SELECT row_number() OVER w AS seq, rail, trade_id, "timestamp", counterparty, currency, amount,
       signed_eur, sum(signed_eur) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
FROM (
  SELECT rail, trade_id, "timestamp", receiver AS counterparty, currency, amount, -eur_amount AS signed_eur,
         payer, receiver, 0 AS side
  FROM priced_payments WHERE payer = 'NL47QXBK0000000000'
  UNION ALL
  SELECT rail, trade_id, "timestamp", payer AS counterparty, currency, amount, eur_amount AS signed_eur,
         payer, receiver, 1 AS side
  FROM priced_payments WHERE receiver = 'NL47QXBK0000000000'
) legs
WINDOW w AS (ORDER BY "timestamp" NULLS FIRST, trade_id NULLS FIRST, payer NULLS FIRST, receiver NULLS FIRST,
             amount NULLS FIRST, currency NULLS FIRST, side)
