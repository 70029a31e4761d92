SELECT currency, usd_rate, eur_rate FROM rate_table
