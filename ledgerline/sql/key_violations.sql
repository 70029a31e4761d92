SELECT 'company' AS table_name, iban AS key_value, count(*) AS rows
FROM company_accounts GROUP BY iban HAVING iban IS NULL OR count(*) >= 2
UNION ALL
SELECT 'rate', currency, count(*)
FROM rate_rows GROUP BY currency HAVING currency IS NULL OR count(*) >= 2
