SELECT *, CAST(row_number() OVER (ORDER BY "timestamp" NULLS FIRST, trade_id NULLS FIRST, payer NULLS FIRST,
                                  receiver NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
                                  fetched_at NULLS FIRST) AS INTEGER) AS pos
FROM (
  SELECT * FROM normalized
  WHERE rail = 'sepa' AND "timestamp" > TIMESTAMP '2023-03-15 00:00:00'
  ORDER BY "timestamp" NULLS FIRST, trade_id NULLS FIRST, payer NULLS FIRST, receiver NULLS FIRST,
           amount NULLS FIRST, currency NULLS FIRST, fetched_at NULLS FIRST
  LIMIT 5000
) page
