SELECT rail, trade_id, count(*) AS payments, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp
FROM payments GROUP BY rail, trade_id HAVING count(*) >= 2
