SELECT iban, company_id, name, address, country FROM company_accounts
