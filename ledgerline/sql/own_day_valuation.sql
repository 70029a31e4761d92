, snapshot_rates AS (
  SELECT currency, fetched_at, min(eur_rate) AS eur_rate
  FROM (SELECT DISTINCT currency, usd_rate, eur_rate, fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM rate_snapshots)
  GROUP BY currency, fetched_at HAVING count(*) = 1 AND min(eur_rate) IS NOT NULL
),
last_of_day AS (
  SELECT currency, CAST(fetched_at AS DATE) AS day, max(fetched_at) AS fetched_at, arg_max(eur_rate, fetched_at) AS eur_rate
  FROM snapshot_rates GROUP BY ALL
)
SELECT n.rail, n.trade_id, n.payer, n.receiver, n.amount, n.currency, n."timestamp", n.month, r.eur_rate,
       r.fetched_at AS rate_fetched_at, CAST(n.amount AS DECIMAL(28,4)) * r.eur_rate AS eur_amount
FROM normalized n ASOF JOIN last_of_day r ON n.currency = r.currency AND CAST(n."timestamp" AS DATE) >= r.day
