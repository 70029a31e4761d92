SELECT rail, month, sum(copies) AS rows, count(*) AS payments, sum(late) AS late_rows
FROM (
  SELECT rail, month, count(*) AS copies,
         count(*) FILTER (WHERE fetched_at >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS late
  FROM normalized
  GROUP BY rail, trade_id, payer, receiver, amount, currency, "timestamp", month
) x
GROUP BY rail, month
