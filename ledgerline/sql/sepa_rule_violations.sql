SELECT trade_id, payer, receiver, amount, currency, raw_timestamp, reasons
FROM (
  SELECT s.id AS trade_id, s.payer, s.receiver, s.amount, s.currency, s."timestamp" AS raw_timestamp,
    list_filter([
      CASE WHEN s.currency IS DISTINCT FROM 'EUR' THEN 'currency' END,
      CASE WHEN s.payer IS NULL OR s.payer NOT IN (SELECT iban FROM company_table) THEN 'payer' END,
      CASE WHEN s.receiver IS NULL OR s.receiver NOT IN (SELECT iban FROM company_table) THEN 'receiver' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM sepa_feed s
) q
WHERE len(reasons) > 0
