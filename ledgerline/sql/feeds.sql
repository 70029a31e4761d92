-- Common definitions: payments of both rails with parsed UTC time, the rate
-- and company tables, and whole payments. Usable time: ISO date, time, up to
-- six fraction digits and a zone (Z or +hh:mm); a real calendar date.
WITH feed_rows AS (
  SELECT 'sepa' AS rail, id AS trade_id, payer, receiver, amount, currency,
         "timestamp" AS raw_timestamp, fetched_at AT TIME ZONE 'UTC' AS fetched_at
  FROM sepa_feed
  UNION ALL
  SELECT 'swift', id, sender, beneficiary, amount, currency,
         "timestamp", fetched_at AT TIME ZONE 'UTC'
  FROM swift_feed
),
parsed_rows AS (
  SELECT *,
    CASE WHEN regexp_matches(raw_timestamp,
                '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
              AND try_cast(substr(raw_timestamp, 1, 10) AS DATE) IS NOT NULL
         THEN try_strptime(regexp_replace(raw_timestamp, 'Z$', '+00:00'),
                           ['%Y-%m-%dT%H:%M:%S.%f%z', '%Y-%m-%dT%H:%M:%S%z']) AT TIME ZONE 'UTC'
    END AS ts
  FROM feed_rows
),
normalized AS (
  SELECT rail, trade_id, payer, receiver, amount, currency, ts AS "timestamp",
         CAST(date_trunc('month', ts) AS DATE) AS month, fetched_at
  FROM parsed_rows WHERE ts IS NOT NULL
),
rate_rows AS (SELECT DISTINCT currency, usd_rate, eur_rate FROM rate_feed),
rate_table AS (
  SELECT currency, min(usd_rate) AS usd_rate, min(eur_rate) AS eur_rate
  FROM rate_rows GROUP BY currency HAVING count(*) = 1 AND currency IS NOT NULL
),
company_lists AS (
  SELECT id, name, address, trim(ibans) AS t FROM company_feed
),
company_items AS (
  SELECT id, name, address,
    CASE WHEN t IS NULL THEN []::VARCHAR[]
         WHEN regexp_matches(t, '^(\[.*\]|\(.*\))$') THEN
           list_filter(list_transform(string_split(substr(t, 2, length(t) - 2), ','),
                                      lambda x: regexp_replace(trim(x), '^[''"]|[''"]$', '', 'g')),
                       lambda x: x <> '')
         WHEN t <> '' THEN [t]
         ELSE []::VARCHAR[] END AS items
  FROM company_lists
),
company_accounts AS (
  SELECT DISTINCT iban, id AS company_id, name, address, substr(iban, 1, 2) AS country
  FROM (SELECT unnest(items) AS iban, id, name, address FROM company_items)
),
company_table AS (
  SELECT iban, min(company_id) AS company_id, min(name) AS name, min(address) AS address,
         substr(iban, 1, 2) AS country
  FROM company_accounts GROUP BY iban HAVING count(*) = 1
),
enriched AS (
  SELECT n.rail, n.trade_id, n.payer, n.receiver, n.amount, n.currency, n."timestamp", n.month,
         CAST(n.amount AS DECIMAL(28,4)) * r.eur_rate AS eur_amount,
         substr(n.payer, 1, 2) AS country_payer, substr(n.receiver, 1, 2) AS country_receiver
  FROM normalized n JOIN rate_table r ON n.currency = r.currency
),
payments AS (
  SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", min(month) AS month,
         count(*) AS copies, min(fetched_at) AS first_fetched_at
  FROM normalized
  GROUP BY rail, trade_id, payer, receiver, amount, currency, "timestamp"
),
priced_payments AS (
  SELECT p.*, CAST(p.amount AS DECIMAL(28,4)) * r.eur_rate AS eur_amount
  FROM payments p JOIN rate_table r ON p.currency = r.currency
  WHERE p.amount IS NOT NULL AND r.eur_rate IS NOT NULL
),
