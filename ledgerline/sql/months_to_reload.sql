SELECT rail, month, count(*) AS late_rows, max(fetched_at) AS last_fetched_at
FROM normalized
WHERE fetched_at > CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 1 DAY
GROUP BY rail, month
