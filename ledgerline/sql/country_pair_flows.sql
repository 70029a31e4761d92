SELECT month, substr(payer, 1, 2) AS payer_country, substr(receiver, 1, 2) AS receiver_country,
       count(*) AS payments, sum(eur_amount) AS eur_total
FROM priced_payments
GROUP BY ALL
