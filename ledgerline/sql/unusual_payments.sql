, histories AS (
  SELECT *, count(*) OVER recent AS history, sum(eur_amount) OVER recent AS total
  FROM priced_payments WHERE payer IS NOT NULL
  WINDOW recent AS (PARTITION BY payer ORDER BY "timestamp"
                    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT rail, trade_id, payer, receiver, amount, currency, "timestamp", eur_amount, history,
       CAST(total AS DOUBLE) / history AS usual_eur
FROM histories WHERE history >= 10 AND total > 0 AND eur_amount * CAST(history AS DECIMAL(9,0)) >= 10 * total
