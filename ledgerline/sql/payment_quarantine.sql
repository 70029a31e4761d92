SELECT rail, trade_id, payer, receiver, amount, currency, raw_timestamp, fetched_at, reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN amount IS NULL THEN 'no_amount' END,
      CASE WHEN payer IS NULL THEN 'no_payer' END,
      CASE WHEN receiver IS NULL THEN 'no_receiver' END,
      CASE WHEN ts IS NULL THEN 'no_timestamp' END], lambda x: x IS NOT NULL) AS reasons
  FROM parsed_rows
) q
WHERE len(reasons) > 0
