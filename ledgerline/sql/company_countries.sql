SELECT co.company_id, co.name,
       coalesce(list_sort(list_distinct(list(x.country))), []::VARCHAR[]) AS countries
FROM (SELECT company_id, min(name) AS name FROM company_table GROUP BY company_id) co
LEFT JOIN (
  SELECT ct.company_id, substr(p.receiver, 1, 2) AS country
  FROM payments p JOIN company_table ct ON p.payer = ct.iban WHERE p.receiver IS NOT NULL
  UNION
  SELECT ct.company_id, substr(p.payer, 1, 2) AS country
  FROM payments p JOIN company_table ct ON p.receiver = ct.iban WHERE p.payer IS NOT NULL
) x ON x.company_id = co.company_id
GROUP BY co.company_id, co.name
