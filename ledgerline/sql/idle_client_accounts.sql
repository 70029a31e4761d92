SELECT iban, company_id, name FROM company_table
WHERE iban NOT IN (SELECT payer FROM normalized WHERE payer IS NOT NULL)
  AND iban NOT IN (SELECT receiver FROM normalized WHERE receiver IS NOT NULL)
